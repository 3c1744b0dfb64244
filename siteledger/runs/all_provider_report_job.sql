-- April and May 2026 in full and June up to the 19th: clicks per month, type
-- and provider, ranked within month and type.
WITH c AS (
  SELECT DISTINCT click_id, product_type, provider_name, strftime(date, '%B %Y') AS period FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-04-01' AND date < DATE '2026-06-20'
), g AS (
  SELECT period, product_type, provider_name AS provider, count(*)::BIGINT AS clicks FROM c GROUP BY ALL
)
SELECT *, (row_number() OVER (
  PARTITION BY period, product_type ORDER BY clicks DESC, provider ASC NULLS LAST
))::INTEGER AS rank_in_type
FROM g
