-- Quote records of quote-shaped responses.
WITH r AS (
  SELECT id, third_party_response::JSON AS j FROM quote_responses
  WHERE coalesce(json_valid(third_party_response), false) AND trim(third_party_response) <> ''
), p AS (
  SELECT id, json_extract(j, '$.quotes') AS x FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.quotes') IN ('ARRAY', 'OBJECT')
), e AS (
  SELECT id, 0 AS pos, x AS rec FROM p WHERE json_type(x) = 'OBJECT'
  UNION ALL
  SELECT id, i::INTEGER AS pos, json_extract(x, '$[' || i || ']') AS rec
  FROM p, range(json_array_length(x)::BIGINT) t(i) WHERE json_type(x) = 'ARRAY'
)
SELECT id, pos, TRY_CAST(rec->>'$.id' AS BIGINT) AS quote_id, rec->>'$.product.name' AS product_name,
  TRY_CAST(rec->>'$.product.tier' AS INTEGER) AS tier, TRY_CAST(rec->>'$.price.amount' AS DOUBLE) AS amount,
  TRY_CAST(rec->>'$.price.gst' AS DOUBLE) AS gst
FROM e
