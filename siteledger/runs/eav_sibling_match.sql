-- Product-id properties paired with each distinct type named in their component.
WITH t AS (
  SELECT DISTINCT cms_component_entity_id, published_content AS product_type FROM cms_entities
  WHERE cms_component_prop_id IN (81, 381) AND published_content IS NOT NULL
)
SELECT e.id AS entity_id, e.cms_component_entity_id, t.product_type, e.published_content
FROM cms_entities e JOIN t USING (cms_component_entity_id)
WHERE e.cms_component_prop_id IN (83, 382)
