-- Rows that landed after their click day, per source and day.
WITH u AS (SELECT DISTINCT click_id, source, date, loaded_at FROM click_log)
SELECT source, date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE date_diff('day', date, loaded_at::DATE) > 0)::BIGINT AS late_rows,
  greatest(max(date_diff('day', date, loaded_at::DATE)), 0)::INTEGER AS max_days_late
FROM u GROUP BY source, date
