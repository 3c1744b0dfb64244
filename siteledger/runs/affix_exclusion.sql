-- Page views outside redirect pages; NULL pages drop.
SELECT * FROM click_log WHERE source = 'ga' AND NOT starts_with(page, '/gts')
