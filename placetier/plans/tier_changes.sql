-- Providers whose tier differs between the median list run and the newest list run.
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
),
b AS (SELECT * FROM history WHERE run_date = (SELECT run_date FROM (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS rn, count(*) OVER () AS n
    FROM (SELECT DISTINCT run_date FROM providers WHERE run_date IS NOT NULL) runs
  ) ranked WHERE rn = (n + 1) // 2)),
a AS (SELECT * FROM history WHERE run_date = (SELECT max(run_date) FROM providers))
SELECT b.provider_id, b.tier AS tier_before, a.tier AS tier_after, b.rating AS rating_before, a.rating AS rating_after
FROM b JOIN a ON a.provider_id = b.provider_id
WHERE a.tier <> b.tier
