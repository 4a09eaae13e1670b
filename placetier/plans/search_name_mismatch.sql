-- Ok calls whose first hit's name is missing or, trimmed and lower-cased,
-- not a prefix of the trimmed, lower-cased search text.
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
named AS (
  SELECT request_id, provider_id, run_date, text_query,
    CASE WHEN json_type(first_hit, '$.displayName.text') = 'VARCHAR'
         THEN json_extract_string(first_hit, '$.displayName.text') END AS hit_name
  FROM classified
  WHERE status = 'ok'
)
SELECT request_id, provider_id, run_date, text_query, hit_name
FROM named
WHERE hit_name IS NULL
   OR NOT starts_with(lower(trim(text_query, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), lower(trim(hit_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))))
