-- Type-and-id references resolved to catalog products; unresolved ones kept.
WITH t AS (
  SELECT DISTINCT cms_component_entity_id, published_content AS product_type FROM cms_entities
  WHERE cms_component_prop_id IN (81, 381) AND published_content IS NOT NULL
), r AS (
  SELECT e.id AS entity_id, t.product_type, e.published_content
  FROM cms_entities e JOIN t USING (cms_component_entity_id)
  WHERE e.cms_component_prop_id IN (83, 382)
)
SELECT r.entity_id, r.product_type, pm.product_id, pm.product_name, pm.provider_name
FROM r LEFT JOIN product_master pm ON pm.product_type = r.product_type
  AND pm.product_id = TRY_CAST(CASE WHEN regexp_full_match(trim(r.published_content), '[+-]?[0-9]+')
                                    THEN trim(r.published_content) END AS BIGINT)
