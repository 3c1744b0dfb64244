-- Clicks per product type and provider for the month to date.
WITH c AS (
  SELECT DISTINCT click_id, product_type, provider_name FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT product_type, provider_name AS provider, count(*)::BIGINT AS clicks FROM c GROUP BY ALL
