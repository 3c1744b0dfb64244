-- Ordered column list of every provider report (month to date).
WITH c AS (
  SELECT DISTINCT click_id, date, provider_name, product_type, product_name FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
), j AS (
  SELECT DISTINCT s.report_id, s.product_type AS spec_type, s.metrics, s.level, s.regex, s.label, s.other_label, c.product_name
  FROM c JOIN report_specs s ON lower(c.provider_name) = lower(s.provider) AND c.product_type = s.product_type
), np AS (
  SELECT report_id, spec_type, count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS n
  FROM j GROUP BY ALL
), cols AS (
  SELECT report_id, spec_type, metrics, spec_type AS col_type, 'TOTAL' AS col_product, 1 AS s2, NULL::VARCHAR AS s3 FROM j WHERE level = 'type'
  UNION SELECT report_id, spec_type, metrics, spec_type, product_name, 0, product_name FROM j WHERE level = 'product'
  UNION SELECT j.report_id, j.spec_type, metrics, j.spec_type, 'TOTAL', 1, NULL FROM j JOIN np USING (report_id, spec_type)
        WHERE level = 'product' AND np.n > 1
  UNION SELECT report_id, spec_type, metrics,
         CASE WHEN coalesce(regexp_matches(product_name, regex), false) THEN label ELSE other_label END, 'TOTAL',
         CASE WHEN coalesce(regexp_matches(product_name, regex), false) THEN 0 ELSE 1 END, NULL FROM j WHERE level = 'regex'
), m AS (SELECT *, unnest(metrics) AS metric, generate_subscripts(metrics, 1) AS m_pos FROM cols)
SELECT report_id, col_type AS product_type, col_product AS product, metric,
       (dense_rank() OVER (PARTITION BY report_id ORDER BY spec_type, s2, s3 NULLS LAST, m_pos))::INTEGER AS col_pos
FROM m
