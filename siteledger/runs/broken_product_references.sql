-- References on CMS pages that lead to no catalog product, with the first reason that holds.
WITH types AS (
  SELECT DISTINCT cms_component_entity_id AS comp, published_content AS type
  FROM cms_entities WHERE cms_component_prop_id IN (81, 381) AND published_content IS NOT NULL
), refs AS (
  SELECT id AS entity_id, cms_page_id, cms_component_entity_id AS comp, published_content AS content,
         trim(published_content, ' ') AS text
  FROM cms_entities WHERE cms_component_prop_id IN (83, 382)
), judged AS (
  SELECT *,
    EXISTS (FROM types t WHERE t.comp = refs.comp) AS typed,
    EXISTS (FROM types t JOIN product_master p ON p.product_type = t.type WHERE t.comp = refs.comp) AS known,
    EXISTS (FROM types t JOIN product_master p ON p.product_type = t.type
            WHERE t.comp = refs.comp AND p.product_id = TRY_CAST(CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN text END AS BIGINT)) AS found
  FROM refs
)
SELECT entity_id, cms_page_id, content,
  CASE WHEN NOT typed THEN 'no type' WHEN NOT known THEN 'unknown type'
       WHEN text IS NULL OR text = '' THEN 'no id' WHEN NOT regexp_full_match(text, '[+-]?[0-9]+') THEN 'bad id'
       ELSE 'unknown product' END AS reason,
  cms_page_id IN (SELECT id FROM cms_pages WHERE is_published = 1)
    AND comp IN (SELECT id FROM cms_components WHERE hidden = 0) AS live
FROM judged WHERE NOT found
