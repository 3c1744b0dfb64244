-- Daily product metrics with missing applications and spend as zero.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name, converted, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT provider_name AS provider, date, product_type, product_name AS product,
       count(*)::BIGINT AS clicks, coalesce(sum(converted), 0)::BIGINT AS apps,
       coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2) AS spend
FROM c GROUP BY ALL
