-- Committed changes with catalog name, provider and group.
WITH committed AS (
  SELECT * FROM field_changes
  WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00' AND state = 'updated'
    AND product_type <> 'MppTab' AND field_name <> 'gts'
), enriched AS (
  SELECT c.change_id, c.product_type, c.product_id, c.field_name, c.field_value, c.previous_field_value, c.state,
         c.scheduled_at, c.updated_at, pm.product_name, pm.provider_id, pm.provider_name AS provider,
         pm.product_group_id, pm.product_group_name
  FROM committed c JOIN product_master pm ON pm.product_type = c.product_type AND pm.product_id = c.product_id
), cf AS (
  SELECT product_type, product_id,
         string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name, updated_at) AS changed_fields
  FROM enriched GROUP BY product_type, product_id
)
SELECT * FROM enriched
