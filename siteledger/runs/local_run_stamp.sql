-- Arrival stamp of each quote response in Sydney time.
SELECT id, strftime(timezone('Australia/Sydney', timezone('UTC', received_at)), '%Y%m%d_%H%M') AS stamp
FROM quote_responses
