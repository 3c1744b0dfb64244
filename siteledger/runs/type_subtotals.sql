-- Per-product daily clicks and spend, plus a per-type daily subtotal.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT provider_name AS provider, date, product_type, product_name AS product, false AS is_subtotal,
       count(*)::BIGINT AS clicks, coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2) AS spend
FROM c GROUP BY provider_name, date, product_type, product_name
UNION ALL
SELECT provider_name, date, product_type, NULL, true,
       count(*)::BIGINT, coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2)
FROM c GROUP BY provider_name, date, product_type
