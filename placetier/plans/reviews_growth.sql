-- Review-count change between a provider's consecutive rating days (daily winners).
WITH winners AS (
  SELECT provider_id, fetched_at, rating, reviews_count
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider_id, fetched_at
      ORDER BY rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
               rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
    FROM ratings
    WHERE provider_id IS NOT NULL AND fetched_at IS NOT NULL
  ) ranked
  WHERE rn = 1
)
SELECT provider_id, fetched_at, reviews_count,
  lag(fetched_at) OVER (PARTITION BY provider_id ORDER BY fetched_at) AS prev_fetched_at,
  reviews_count - lag(reviews_count) OVER (PARTITION BY provider_id ORDER BY fetched_at) AS reviews_delta
FROM winners
