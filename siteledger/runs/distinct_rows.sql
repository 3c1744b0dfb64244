-- Each distinct click-log row once.
SELECT DISTINCT * FROM click_log
