-- Catalog rows of configured types, minus Electricity.
SELECT * FROM product_master
WHERE product_type IN (SELECT product_type FROM report_specs) AND product_type <> 'Electricity'
