-- Date-by-product cross-tab per type with an All row, All column and grand cell.
WITH c AS (
  SELECT DISTINCT click_id, date, product_type, product_name, converted, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT product_type, date, product_name AS product, false AS all_dates, false AS all_products,
       count(*)::BIGINT AS clicks, coalesce(sum(converted), 0)::BIGINT AS apps,
       coalesce(sum(earnings_per_e2e), 0)::DECIMAL(28,2) AS spend
FROM c GROUP BY product_type, date, product_name
UNION ALL
SELECT product_type, NULL, product_name, true, false, count(*), coalesce(sum(converted), 0),
       coalesce(sum(earnings_per_e2e), 0) FROM c GROUP BY product_type, product_name
UNION ALL
SELECT product_type, date, NULL, false, true, count(*), coalesce(sum(converted), 0),
       coalesce(sum(earnings_per_e2e), 0) FROM c GROUP BY product_type, date
UNION ALL
SELECT product_type, NULL, NULL, true, true, count(*), coalesce(sum(converted), 0),
       coalesce(sum(earnings_per_e2e), 0) FROM c GROUP BY product_type
