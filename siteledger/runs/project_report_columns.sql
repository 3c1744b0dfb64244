-- Committed changes in the details layout.
WITH c AS (
  SELECT * FROM field_changes
  WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00' AND state = 'updated'
    AND product_type <> 'MppTab' AND field_name <> 'gts'
)
SELECT updated_at::DATE AS updated_at, product_type, product_id, field_name AS changes,
  replace(replace(regexp_replace(field_value, '--- ?', '', 'g'), chr(10), '; '), '''' || ';', '') AS new_value,
  replace(replace(regexp_replace(previous_field_value, '--- ?', '', 'g'), chr(10), '; '), '''' || ';', '') AS previous_value,
  scheduled_at, updated_at AS added_to_admin, 'compare.example' AS product_page_link
FROM c
