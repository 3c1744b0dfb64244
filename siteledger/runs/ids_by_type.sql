-- Distinct changed product ids per type, ascending.
WITH c AS (
  SELECT * FROM field_changes
  WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00' AND state = 'updated'
    AND product_type <> 'MppTab' AND field_name <> 'gts'
)
SELECT product_type, array_sort(list(DISTINCT product_id)) AS product_ids FROM c GROUP BY product_type
