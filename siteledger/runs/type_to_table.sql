-- Legacy table names of every type in the catalog or change log.
WITH t AS (
  SELECT product_type FROM product_master UNION SELECT product_type FROM field_changes
), s AS (
  SELECT product_type, regexp_replace(lower(regexp_replace(product_type, '(\p{Lu})', '_\1', 'g')), '^_', '') AS snake
  FROM t WHERE product_type IS NOT NULL
)
SELECT product_type, snake || 's' AS table_name, snake || '_versions' AS version_table_name FROM s
