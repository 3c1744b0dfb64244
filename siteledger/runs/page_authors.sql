-- Pages with one row per bridged author; authorless pages keep one row.
SELECT p.id AS page_id, b.cms_author_id AS author_id, a.name AS author_name
FROM cms_pages p
LEFT JOIN cms_authors_pages b ON b.cms_page_id = p.id
LEFT JOIN cms_authors a ON a.id = b.cms_author_id
