-- Premium records of premium-shaped responses.
WITH r AS (
  SELECT id, third_party_response::JSON AS j FROM quote_responses
  WHERE coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> ''
), p AS (
  SELECT id, json_extract(j, '$.premiums') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.premiums') IN ('ARRAY', 'OBJECT')
), e AS (
  SELECT id, 0 AS pos, x AS rec FROM p WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
)
SELECT id, pos, rec->>'$.planCode' AS plan_code, rec->>'$.planName' AS plan_name,
  TRY_CAST(rec->>'$.excess' AS BIGINT) AS excess, TRY_CAST(rec->>'$.premium' AS DOUBLE) AS premium,
  (CASE WHEN json_type(rec, '$.benefits') = 'OBJECT' THEN len(list_distinct(json_keys(rec, '$.benefits'))) ELSE 0 END)::INTEGER AS benefit_count
FROM e
