-- Product-id properties with content, on published pages, in shown components.
SELECT e.* FROM cms_entities e
WHERE e.cms_component_prop_id IN (83, 382) AND e.published_content IS NOT NULL
  AND e.cms_page_id IN (SELECT id FROM cms_pages WHERE is_published = 1)
  AND e.cms_component_entity_id IN (SELECT id FROM cms_components WHERE hidden = 0)
