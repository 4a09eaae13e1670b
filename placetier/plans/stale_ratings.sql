-- Providers of the newest list whose latest rating is missing, undated or over 90 days old.
WITH latest AS (
  SELECT provider_id, rating, reviews_count, rating_source, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider_id
      ORDER BY fetched_at DESC NULLS LAST, rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
             rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
    FROM ratings
  ) ranked
  WHERE rn = 1
),
ids AS (
  SELECT DISTINCT provider_id FROM providers
  WHERE run_date = (SELECT max(run_date) FROM providers) AND provider_id IS NOT NULL
),
joined AS (
  SELECT i.provider_id, l.fetched_at AS last_fetched_at,
    CAST(CAST((SELECT max(run_date) FROM providers) AS DATE) - l.fetched_at AS INTEGER) AS days_since
  FROM ids i LEFT JOIN latest l ON l.provider_id = i.provider_id
)
SELECT provider_id, last_fetched_at, days_since
FROM joined
WHERE last_fetched_at IS NULL OR days_since > 90
