-- URL slug of every provider name.
SELECT DISTINCT provider_name, lower(replace(provider_name, ' ', '-')) AS slug
FROM product_master WHERE provider_name IS NOT NULL
