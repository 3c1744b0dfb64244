-- Clicks and spend per provider and month: known when the month was closed, and landed since.
WITH clicks AS (
  SELECT DISTINCT click_id, provider_name AS provider, CAST(date_trunc('month', date) AS DATE) AS month,
         coalesce(earnings_per_e2e, 0) AS spend,
         loaded_at <= date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 9 HOUR AS known
  FROM click_log WHERE source = 'gts'
)
SELECT provider, month, count(*) FILTER (WHERE known) AS clicks_at_close, coalesce(sum(spend) FILTER (WHERE known), 0) AS spend_at_close,
       count(*) FILTER (WHERE NOT known) AS clicks_since, coalesce(sum(spend) FILTER (WHERE NOT known), 0) AS spend_since
FROM clicks GROUP BY provider, month
