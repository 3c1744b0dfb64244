-- Bucket of each product name seen for every regex-level spec row, all dates.
WITH s AS (SELECT * FROM report_specs WHERE level = 'regex'),
n AS (SELECT DISTINCT lower(provider_name) AS pk, product_type, product_name FROM click_log WHERE source = 'gts')
SELECT DISTINCT s.report_id, s.product_type, n.product_name,
       CASE WHEN coalesce(regexp_matches(n.product_name, s.regex), false) THEN s.label ELSE s.other_label END AS bucket
FROM n JOIN s ON n.pk = lower(s.provider) AND n.product_type = s.product_type
