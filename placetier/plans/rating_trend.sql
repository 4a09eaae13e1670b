-- Days, first and last daily rating, mean and sample deviation per provider.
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
SELECT provider_id, count(*) AS days,
  first(rating ORDER BY fetched_at) AS first_rating,
  first(rating ORDER BY fetched_at DESC) AS last_rating,
  avg(rating) AS mean_rating,
  stddev_samp(rating) AS stddev_rating
FROM winners
GROUP BY provider_id
