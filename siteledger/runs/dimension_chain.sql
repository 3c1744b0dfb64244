-- Product-id properties with page, last editor, template and component visibility.
SELECT e.id AS entity_id, e.cms_page_id, p.path, p.is_published, u.name AS last_updater, t.name AS template, c.hidden
FROM cms_entities e
LEFT JOIN cms_pages p ON p.id = e.cms_page_id
LEFT JOIN cms_users u ON u.id = p.updater_id
LEFT JOIN cms_templates t ON t.id = p.cms_template_id
LEFT JOIN cms_components c ON c.id = e.cms_component_entity_id
WHERE e.cms_component_prop_id IN (83, 382)
