-- Home-loan and credit-card clicks per day, days of either type, gaps as zero.
WITH c AS (
  SELECT DISTINCT click_id, date, product_type FROM click_log
  WHERE source = 'gts' AND date >= DATE '2026-06-01' AND date < DATE '2026-06-20'
), a AS (SELECT date, count(*) AS n FROM c WHERE product_type = 'HomeLoan' GROUP BY date),
b AS (SELECT date, count(*) AS n FROM c WHERE product_type = 'CreditCard' GROUP BY date)
SELECT coalesce(a.date, b.date) AS date, coalesce(a.n, 0)::BIGINT AS home_loan_clicks,
       coalesce(b.n, 0)::BIGINT AS credit_card_clicks
FROM a FULL OUTER JOIN b ON a.date = b.date
