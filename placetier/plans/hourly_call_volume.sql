-- Calls and timeouts per UTC hour of requested_at and outcome.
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
)
SELECT date_trunc('hour', requested_at) AS window_start, status, count(*) AS calls,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts
FROM classified
GROUP BY 1, 2
