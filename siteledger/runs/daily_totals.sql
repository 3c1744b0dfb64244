-- Daily clicks and spend per provider and type, with a period total row.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT provider_name AS provider, product_type, date, false AS is_total,
       count(*)::BIGINT AS clicks, coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2) AS spend
FROM c GROUP BY provider_name, product_type, date
UNION ALL
SELECT provider_name, product_type, NULL, true, count(*)::BIGINT, coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2)
FROM c GROUP BY provider_name, product_type
