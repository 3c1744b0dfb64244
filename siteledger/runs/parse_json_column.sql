-- Validity and sorted distinct top-level keys of every response.
SELECT id,
  coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> '' AS valid,
  CASE WHEN coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> '' THEN
    CASE WHEN json_type(third_party_response::JSON) = 'OBJECT'
         THEN list_sort(list_distinct(json_keys(third_party_response::JSON))) ELSE []::VARCHAR[] END
  END AS top_keys
FROM quote_responses
