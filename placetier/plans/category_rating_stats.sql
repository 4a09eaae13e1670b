-- Rows, rated rows, mean and median rating per category of the newest directory.
WITH directory_rows AS (
WITH latest AS (
  SELECT provider_id, rating, reviews_count
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider_id
      ORDER BY fetched_at DESC NULLS LAST, rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
               rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
    FROM ratings
  ) ranked
  WHERE rn = 1
)
SELECT p.provider_id, p.display_name, p.category, p.website, p.phone, l.rating, l.reviews_count,
       CASE WHEN l.rating >= 3.8 AND l.reviews_count >= 30 THEN 'Gold'
            WHEN l.rating >= 3.0 AND (l.rating < 3.8 OR l.reviews_count < 30) THEN 'Silver'
            ELSE 'Bronze' END AS tier
FROM providers p
LEFT JOIN latest l ON p.provider_id = l.provider_id
WHERE p.run_date = (SELECT max(run_date) FROM providers)
)
SELECT category, count(*) AS rows, count(rating) AS rated, avg(rating) AS mean_rating,
  quantile_cont(rating, 0.5) AS median_rating
FROM directory_rows GROUP BY category
