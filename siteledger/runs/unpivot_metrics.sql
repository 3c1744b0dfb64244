-- Zero-filled daily product metrics as one row per metric.
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name, converted, earnings_per_e2e
  FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
), m AS (
  SELECT provider_name AS provider, date, product_type, product_name AS product,
         count(*)::DECIMAL(38,2) AS c, coalesce(sum(converted), 0)::DECIMAL(38,2) AS a,
         coalesce(sum(earnings_per_e2e), 0)::DECIMAL(38,2) AS s
  FROM c GROUP BY ALL
)
SELECT provider, date, product_type, product, 'Clicks' AS metric, c AS value FROM m
UNION ALL SELECT provider, date, product_type, product, 'Apps', a FROM m
UNION ALL SELECT provider, date, product_type, product, 'Spend', s FROM m
