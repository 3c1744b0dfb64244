-- Per page: last update with fallback, full link, last editor or 'unknown'.
SELECT p.id AS page_id, coalesce(p.page_updated_at, p.published_at) AS page_last_updated,
       'https://compare.example' || p.path AS page_link, coalesce(u.name, 'unknown') AS last_updater
FROM cms_pages p LEFT JOIN cms_users u ON u.id = p.updater_id
