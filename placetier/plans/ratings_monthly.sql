-- Per calendar month: providers, daily winners, rated winners and mean rating.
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
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month,
  count(DISTINCT provider_id) AS providers, count(*) AS winners, count(rating) AS rated,
  avg(rating) AS mean_rating
FROM winners
GROUP BY 1
