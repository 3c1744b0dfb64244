-- Changes committed after 2026-06-01 00:00, minus the internal type and link field.
SELECT * FROM field_changes
  WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00' AND state = 'updated'
    AND product_type <> 'MppTab' AND field_name <> 'gts'
