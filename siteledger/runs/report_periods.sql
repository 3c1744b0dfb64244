-- Period bounds and labels for each click-log day taken as a run date.
WITH d AS (SELECT DISTINCT date AS d FROM click_log WHERE date IS NOT NULL)
SELECT d, date_trunc('month', d)::DATE AS mtd_start, d AS mtd_end, date_trunc('month', d)::DATE = d AS mtd_empty,
       (date_trunc('month', d) - INTERVAL 1 MONTH)::DATE AS prior_start, date_trunc('month', d)::DATE AS prior_end,
       strftime(d, '%B %Y') AS mtd_label, strftime(date_trunc('month', d) - INTERVAL 1 MONTH, '%B %Y') AS prior_label,
       (d - INTERVAL 7 DAY)::DATE AS back_7, (d - INTERVAL 40 DAY)::DATE AS back_40
FROM d
