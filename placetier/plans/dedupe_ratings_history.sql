-- Distinct lookups with their first landing run and number of copies.
SELECT provider_id, rating, reviews_count, rating_source, places_id, fetched_at,
  min(run_date) AS first_run_date, count(*) AS copies
FROM ratings
GROUP BY ALL
