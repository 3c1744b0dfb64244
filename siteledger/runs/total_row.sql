-- Zero-filled daily product metrics plus a total over all days per product.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name, converted, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT provider_name AS provider, date, product_type, product_name AS product,
       count(*)::BIGINT AS clicks, coalesce(sum(converted), 0)::BIGINT AS apps,
       coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2) AS spend, false AS is_total
FROM c GROUP BY provider_name, date, product_type, product_name
UNION ALL
SELECT provider_name, NULL, product_type, product_name,
       count(*)::BIGINT, coalesce(sum(converted), 0)::BIGINT,
       coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2), true
FROM c GROUP BY provider_name, product_type, product_name
