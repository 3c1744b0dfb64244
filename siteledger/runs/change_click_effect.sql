WITH edits AS (
  SELECT DISTINCT product_type, product_id, field_name, CAST(updated_at AS DATE) AS change_date
  FROM field_changes
  WHERE state = 'updated' AND product_type <> 'MppTab' AND field_name <> 'gts'
), clicks AS (
  SELECT DISTINCT click_id, product_type, product_id, date FROM click_log WHERE source = 'gts'
), covered AS (SELECT min(date) AS first, max(date) AS last FROM clicks)
SELECT e.product_type, e.product_id, e.field_name, e.change_date,
       count(*) FILTER (WHERE c.date BETWEEN e.change_date - 7 AND e.change_date - 1) AS clicks_before,
       count(*) FILTER (WHERE c.date BETWEEN e.change_date + 1 AND e.change_date + 7) AS clicks_after,
       coalesce(e.change_date - 7 >= min(covered.first) AND e.change_date + 7 <= min(covered.last), false) AS complete
FROM edits e
CROSS JOIN covered
LEFT JOIN clicks c
  ON c.product_type = e.product_type AND c.product_id = e.product_id
 AND c.date BETWEEN e.change_date - 7 AND e.change_date + 7
GROUP BY e.product_type, e.product_id, e.field_name, e.change_date
