-- Flat quote records of all three response shapes.
WITH r AS (
  SELECT id, third_party_response::JSON AS j FROM quote_responses
  WHERE coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> ''
),
p_premiums AS (
  SELECT id, json_extract(j, '$.premiums') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.premiums') IN ('ARRAY', 'OBJECT')
), e_premiums AS (
  SELECT id, 0 AS pos, x AS rec FROM p_premiums WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p_premiums, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
),
p_quotes AS (
  SELECT id, json_extract(j, '$.quotes') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.quotes') IN ('ARRAY', 'OBJECT')
), e_quotes AS (
  SELECT id, 0 AS pos, x AS rec FROM p_quotes WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p_quotes, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
),
p_envelope AS (
  SELECT id, json_extract(j, '$.Envelope.Body.policyResponse.products.product') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.Envelope.Body.policyResponse.products.product') IN ('ARRAY', 'OBJECT')
), e_envelope AS (
  SELECT id, 0 AS pos, x AS rec FROM p_envelope WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p_envelope, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
)
SELECT id AS response_id, 'premiums' AS shape, pos, rec->>'$.planName' AS name, TRY_CAST(rec->>'$.premium' AS DOUBLE) AS amount, NULL::VARCHAR[] AS benefit_names FROM e_premiums
UNION ALL
SELECT id AS response_id, 'quotes' AS shape, pos, rec->>'$.product.name' AS name, TRY_CAST(rec->>'$.price.amount' AS DOUBLE) AS amount, NULL::VARCHAR[] AS benefit_names FROM e_quotes
UNION ALL
SELECT id AS response_id, 'envelope' AS shape, pos, rec->>'$.name' AS name, TRY_CAST(rec->>'$.premium.amount' AS DOUBLE) AS amount, CASE json_type(rec, '$.benefits.benefit')
    WHEN 'ARRAY' THEN list_transform(json_extract(rec, '$.benefits.benefit[*]'), lambda b: json_extract_string(b, '$.name'))
    WHEN 'OBJECT' THEN [json_extract_string(rec, '$.benefits.benefit.name')]
    ELSE []::VARCHAR[] END AS benefit_names FROM e_envelope
