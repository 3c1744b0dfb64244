-- Benefit names of every envelope product record, in order.
WITH r AS (
  SELECT id, third_party_response::JSON AS j FROM quote_responses
  WHERE coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> ''
), p AS (
  SELECT id, json_extract(j, '$.Envelope.Body.policyResponse.products.product') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.Envelope.Body.policyResponse.products.product') IN ('ARRAY', 'OBJECT')
), e AS (
  SELECT id, 0 AS pos, x AS rec FROM p WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
)
SELECT id, pos, CASE json_type(rec, '$.benefits.benefit')
    WHEN 'ARRAY' THEN list_transform(json_extract(rec, '$.benefits.benefit[*]'), lambda b: json_extract_string(b, '$.name'))
    WHEN 'OBJECT' THEN [json_extract_string(rec, '$.benefits.benefit.name')]
    ELSE []::VARCHAR[] END AS benefit_names
FROM e
