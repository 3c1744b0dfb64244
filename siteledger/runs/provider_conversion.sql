-- Month-to-date clicks, applications and applications per click per type and provider.
WITH c AS (
  SELECT DISTINCT click_id, product_type, provider_name, converted FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
)
SELECT product_type, provider_name AS provider, count(*)::BIGINT AS clicks,
  coalesce(sum(converted), 0)::BIGINT AS apps,
  round(coalesce(sum(converted), 0)::DECIMAL(20,4) / count(*), 4)::DECIMAL(10,4) AS conversion
FROM c GROUP BY ALL
