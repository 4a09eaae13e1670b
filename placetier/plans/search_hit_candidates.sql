-- Every non-empty object hit of every ok call, with its rank and typed fields.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM search_responses
),
hit1 AS (
  SELECT *, json_type(j) AS root_type, json_extract(j, '$.places[0]') AS first_hit
  FROM parsed
),
classified AS (
  SELECT *,
    CASE
      WHEN http_status IS NULL OR http_status < 200 OR http_status > 299
           OR root_type IS DISTINCT FROM 'OBJECT' THEN 'error'
      WHEN json_type(first_hit) = 'OBJECT'
           AND coalesce(json_type(first_hit, '$.rating'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'error'
      WHEN json_type(first_hit) = 'OBJECT'
           AND coalesce(json_type(first_hit, '$.userRatingCount'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'error'
      WHEN json_type(first_hit) = 'OBJECT' AND len(json_keys(first_hit)) > 0 THEN 'ok'
      ELSE 'no_match'
    END AS status
  FROM hit1
),
arrays AS (
  SELECT request_id, json_extract(j, '$.places') AS places
  FROM classified
  WHERE status = 'ok'
),
positions AS (
  SELECT request_id, places, unnest(range(CAST(json_array_length(places) AS BIGINT))) AS i
  FROM arrays
),
hits AS (
  SELECT request_id, CAST(i + 1 AS INTEGER) AS hit_rank, json_extract(places, '$[' || i || ']') AS h
  FROM positions
)
SELECT request_id, hit_rank,
  CASE WHEN json_type(h, '$.id') = 'VARCHAR' THEN json_extract_string(h, '$.id') END AS place_id,
  CASE WHEN json_type(h, '$.displayName.text') = 'VARCHAR' THEN json_extract_string(h, '$.displayName.text') END AS hit_name,
  CASE WHEN json_type(h, '$.rating') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(h, '$.rating') AS DOUBLE) END AS rating,
  CASE WHEN json_type(h, '$.userRatingCount') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(h, '$.userRatingCount') AS BIGINT) END AS reviews_count,
  CASE WHEN json_type(h, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(h, '$.location.latitude') AS DOUBLE) END AS hit_lat,
  CASE WHEN json_type(h, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
       THEN CAST(json_extract(h, '$.location.longitude') AS DOUBLE) END AS hit_lon
FROM hits
WHERE json_type(h) = 'OBJECT' AND len(json_keys(h)) > 0
