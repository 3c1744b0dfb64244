-- Clicks, applications and spend per provider, day, type and product name, over all days.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name, converted, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts'
)
SELECT provider_name AS provider, date, product_type, product_name AS product,
       count(*)::BIGINT AS clicks, sum(converted)::BIGINT AS apps, sum(earnings_per_e2e)::DECIMAL(28,2) AS spend
FROM c GROUP BY ALL
