-- Freshness score of every page on 2026-06-20.
SELECT id AS page_id,
  (CASE WHEN page_updated_at IS NULL OR date_diff('day', page_updated_at::DATE, DATE '2026-06-20') < 180
        OR starts_with(lower(path), '/best') THEN 3 ELSE 1 END)::INTEGER AS recency
FROM cms_pages
