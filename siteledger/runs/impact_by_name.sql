-- Listings of changed products matched on type, provider and name.
WITH ids AS (
  SELECT id AS entity_id, cms_page_id, cms_component_entity_id AS comp, published_content AS content
  FROM cms_entities WHERE cms_component_prop_id IN (83, 382) AND published_content IS NOT NULL
), types AS (
  SELECT DISTINCT cms_component_entity_id AS comp, published_content AS product_type
  FROM cms_entities
  WHERE cms_component_prop_id IN (81, 381) AND published_content IS NOT NULL
    AND published_content IN (SELECT product_type FROM product_master
                              WHERE product_type NOT IN ('Electricity', 'PrepaidTravelCard', 'HomeLoanBrokerReferral'))
), l AS (
  SELECT ids.*, types.product_type FROM ids JOIN types USING (comp)
  WHERE comp IN (SELECT id FROM cms_components WHERE hidden = 0)
), listings AS (
  SELECT DISTINCT pm.product_id, pm.provider_name AS provider, pm.product_name,
    coalesce(p.page_updated_at, p.published_at) AS page_last_updated,
    (CASE WHEN p.page_updated_at IS NULL
            OR date_diff('day', p.page_updated_at::DATE, DATE '2026-06-20') < 180
            OR starts_with(lower(p.path), '/best') THEN 3 ELSE 1 END)::INTEGER AS recency,
    'https://compare.example' || p.path AS page_link,
    a.name AS page_author, coalesce(u.name, 'unknown') AS last_updater, t.name AS template, l.product_type
  FROM l JOIN cms_pages p ON p.id = l.cms_page_id AND p.is_published = 1
  LEFT JOIN product_master pm ON pm.product_type = l.product_type
       AND pm.product_id = TRY_CAST(CASE WHEN regexp_full_match(trim(l.content), '[+-]?[0-9]+') THEN trim(l.content) END AS BIGINT)
  LEFT JOIN cms_users u ON u.id = p.updater_id
  LEFT JOIN cms_templates t ON t.id = p.cms_template_id
  LEFT JOIN cms_authors_pages ap ON ap.cms_page_id = p.id
  LEFT JOIN cms_authors a ON a.id = ap.cms_author_id
),
committed AS (
  SELECT * FROM field_changes
  WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00' AND state = 'updated'
    AND product_type <> 'MppTab' AND field_name <> 'gts'
), enriched AS (
  SELECT c.change_id, c.product_type, c.product_id, c.field_name, c.field_value, c.previous_field_value, c.state,
         c.scheduled_at, c.updated_at, pm.product_name, pm.provider_id, pm.provider_name AS provider,
         pm.product_group_id, pm.product_group_name
  FROM committed c JOIN product_master pm ON pm.product_type = c.product_type AND pm.product_id = c.product_id
), cf AS (
  SELECT product_type, product_id,
         string_agg(field_name, ', ' ORDER BY updated_at::DATE, field_name, updated_at) AS changed_fields
  FROM enriched GROUP BY product_type, product_id
), named AS (
  SELECT DISTINCT cf.product_type, e.provider, e.product_name, cf.product_id, cf.changed_fields
  FROM cf JOIN enriched e ON e.product_type = cf.product_type AND e.product_id = cf.product_id
)
SELECT l.*, n.changed_fields FROM listings l
JOIN named n ON n.product_type = l.product_type AND n.provider IS NOT DISTINCT FROM l.provider
  AND n.product_name IS NOT DISTINCT FROM l.product_name
