-- Listed providers per run and tier, tiers as of each run's landings.
WITH listed AS (
  SELECT DISTINCT run_date, provider_id FROM providers WHERE provider_id IS NOT NULL
),
candidates AS (
  SELECT l.run_date, l.provider_id, r.rating, r.reviews_count,
    row_number() OVER (
      PARTITION BY l.run_date, l.provider_id
      ORDER BY r.fetched_at DESC NULLS LAST, r.rating_source ASC NULLS FIRST, r.places_id ASC NULLS FIRST,
               r.rating ASC NULLS FIRST, r.reviews_count ASC NULLS FIRST) AS rn
  FROM listed l
  LEFT JOIN ratings r ON r.provider_id = l.provider_id AND r.run_date <= l.run_date
),
history AS (
  SELECT run_date, provider_id, rating, reviews_count,
    CASE WHEN rating >= 3.8 AND reviews_count >= 30 THEN 'Gold'
       WHEN rating >= 3.0 AND (rating < 3.8 OR reviews_count < 30) THEN 'Silver'
       ELSE 'Bronze' END AS tier
  FROM candidates
  WHERE rn = 1
)
SELECT run_date, tier, count(*) AS providers, count(rating) AS rated FROM history GROUP BY run_date, tier
