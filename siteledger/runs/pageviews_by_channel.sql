-- Unique page views of 2026-06-13 .. 2026-06-19 per page and channel group.
WITH v AS (
  SELECT DISTINCT click_id, page, sub_channel FROM click_log
  WHERE source = 'ga' AND date >= DATE '2026-06-13' AND date < DATE '2026-06-20'
    AND NOT starts_with(page, '/gts')
)
SELECT split_part(page, '?', 1) AS page,
       count(*) FILTER (WHERE sub_channel IN ('Search(Google)', 'Search(Bing)'))::BIGINT AS search,
       count(*) FILTER (WHERE sub_channel IN ('Organic', 'Direct'))::BIGINT AS organic_direct,
       count(*) FILTER (WHERE sub_channel IS NOT NULL AND sub_channel NOT IN ('Organic', 'Direct', 'Search'))::BIGINT AS other_paid,
       count(*)::BIGINT AS total
FROM v GROUP BY 1
