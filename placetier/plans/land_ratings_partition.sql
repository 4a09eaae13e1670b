-- Ratings history after replacing the newest searched run's google_places partition
-- with that run's fetched ratings.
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
fetched AS (
  SELECT provider_id,
    CASE WHEN json_type(first_hit, '$.rating') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN CAST(json_extract(first_hit, '$.rating') AS DOUBLE) END AS rating,
    CASE WHEN json_type(first_hit, '$.userRatingCount') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(first_hit, '$.userRatingCount') AS BIGINT) END AS reviews_count,
    'google_places_v1' AS rating_source,
    CASE WHEN json_type(first_hit, '$.id') = 'VARCHAR' THEN json_extract_string(first_hit, '$.id') END AS places_id,
    CAST(run_date AS DATE) AS fetched_at
  FROM classified
  WHERE status = 'ok' AND run_date = (SELECT max(run_date) FROM search_responses)
),
history AS (
  SELECT * FROM ratings
  WHERE NOT (source = 'google_places' AND run_date = (SELECT max(run_date) FROM search_responses))
  UNION ALL
  SELECT *, 'google_places' AS source, (SELECT max(run_date) FROM search_responses) AS run_date FROM fetched
)
SELECT * FROM history
