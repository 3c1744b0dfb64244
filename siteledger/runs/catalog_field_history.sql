WITH saves AS (
  SELECT product_type, product_id, field_name, updated_at, field_value,
         row_number() OVER (PARTITION BY product_type, product_id, field_name, updated_at ORDER BY change_id DESC) AS newest
  FROM field_changes
  WHERE state = 'updated' AND product_type <> 'MppTab' AND field_name <> 'gts'
), valued AS (
  SELECT *, lag(field_value) OVER f AS before, row_number() OVER f AS n
  FROM saves WHERE newest = 1
  WINDOW f AS (PARTITION BY product_type, product_id, field_name ORDER BY updated_at)
)
SELECT product_type, product_id, field_name, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_type, product_id, field_name ORDER BY updated_at) AS valid_to,
       field_value AS value
FROM valued WHERE n = 1 OR before IS DISTINCT FROM field_value
