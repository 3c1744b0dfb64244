-- Outbound clicks of 2026-06-01 .. 2026-06-19, copies kept.
SELECT * FROM click_log
WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
