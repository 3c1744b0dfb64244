-- Each distinct page with its query string removed.
SELECT DISTINCT page, split_part(page, '?', 1) AS stripped FROM click_log WHERE page IS NOT NULL
