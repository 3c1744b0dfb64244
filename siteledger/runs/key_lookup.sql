-- Catalog rows of products named anywhere in the change log.
SELECT * FROM product_master pm
WHERE EXISTS (SELECT 1 FROM field_changes f WHERE f.product_type = pm.product_type AND f.product_id = pm.product_id)
