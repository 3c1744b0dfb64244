-- Responses that are NULL, empty or not valid JSON, with the reason.
SELECT id, request_url,
  CASE WHEN third_party_response IS NULL THEN 'null'
       WHEN trim(third_party_response) = '' THEN 'empty'
       ELSE 'invalid json' END AS reason
FROM quote_responses
WHERE NOT (coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> '')
