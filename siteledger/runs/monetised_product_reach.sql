-- Pages, views and clicks in a week of every product with an active link.
WITH listings_now AS (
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
  )
  SELECT * FROM listings
), placed AS (
  SELECT product_type, product_id, page_link, max(recency) AS recency FROM listings_now WHERE product_id IS NOT NULL GROUP BY ALL
), week AS (
  SELECT DISTINCT click_id, source, product_type, product_id,
         'https://compare.example' || regexp_replace(regexp_replace(page, '[?].*$', ''), '/$', '') AS link
  FROM click_log WHERE date >= DATE '2026-06-13' AND date < DATE '2026-06-20'
), views AS (SELECT link, count(*) AS n FROM week WHERE source = 'ga' GROUP BY link)
SELECT p.product_type, p.product_id, p.provider_name AS provider, p.product_name,
  (SELECT count(*) FROM placed l WHERE l.product_type = p.product_type AND l.product_id = p.product_id) AS pages,
  (SELECT count(*) FROM placed l WHERE l.product_type = p.product_type AND l.product_id = p.product_id AND l.recency = 3) AS fresh_pages,
  CAST((SELECT coalesce(sum(n), 0) FROM placed l JOIN views ON link = page_link WHERE l.product_type = p.product_type AND l.product_id = p.product_id) AS BIGINT) AS views,
  (SELECT count(*) FROM week w WHERE w.source = 'gts' AND w.product_type = p.product_type AND w.product_id = p.product_id) AS clicks
FROM product_master p
WHERE p.product_type NOT IN ('Electricity', 'PrepaidTravelCard', 'HomeLoanBrokerReferral')
  AND EXISTS (FROM links k WHERE k.active = 1 AND k.product_type = p.product_type AND k.product_id = p.product_id)
