-- Benefits of envelope product records, one row per benefit.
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
), b AS (
  SELECT id, pos, json_extract(rec, '$.benefits.benefit') AS x FROM e
  WHERE json_type(rec, '$.benefits.benefit') IN ('ARRAY', 'OBJECT')
), bs AS (
  SELECT id, pos, 0 AS benefit_pos, x AS ben FROM b WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, pos, i::INTEGER, json_extract(x, '$[' || i || ']') FROM b, range(json_array_length(x)::BIGINT) t(i)
  WHERE json_type(x) = 'ARRAY'
)
SELECT id, pos, benefit_pos::INTEGER AS benefit_pos, ben->>'$.name' AS name, TRY_CAST(ben->>'$.limit' AS BIGINT) AS "limit"
FROM bs
