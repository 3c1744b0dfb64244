-- Month-to-date clicks per type and provider, ranked within type.
WITH c AS (
  SELECT DISTINCT click_id, product_type, provider_name FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
), g AS (
  SELECT product_type, provider_name AS provider, count(*)::BIGINT AS clicks FROM c GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY product_type ORDER BY clicks DESC, provider ASC NULLS LAST))::INTEGER AS rank_in_type
FROM g
