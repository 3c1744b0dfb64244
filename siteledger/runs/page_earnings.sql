-- Views, clicks, applications and spend per month and content page.
WITH visits AS (SELECT DISTINCT click_id, date, source, page, converted, earnings_per_e2e FROM click_log),
ids AS (SELECT path, min(id) AS page_id FROM cms_pages GROUP BY path)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, page_id,
       count(*) FILTER (WHERE source = 'ga') AS views, count(*) FILTER (WHERE source = 'gts') AS clicks,
       CAST(coalesce(sum(converted) FILTER (WHERE source = 'gts'), 0) AS BIGINT) AS apps,
       coalesce(sum(earnings_per_e2e) FILTER (WHERE source = 'gts'), 0) AS spend
FROM visits LEFT JOIN ids ON path = regexp_replace(regexp_replace(page, '[?].*$', ''), '/$', '')
WHERE source = 'gts' OR (source = 'ga' AND NOT coalesce(starts_with(page, '/gts'), false))
GROUP BY 1, 2
