-- Ratings rows that break a basic rule, with the first broken rule.
SELECT * FROM (
  SELECT provider_id, rating, reviews_count, rating_source, places_id, fetched_at, source, run_date,
    CASE WHEN provider_id IS NULL THEN 'no_provider'
         WHEN rating IS NOT NULL AND (isnan(rating) OR rating < 1.0 OR rating > 5.0) THEN 'bad_rating'
         WHEN reviews_count < 0 THEN 'bad_count'
         WHEN fetched_at IS NULL THEN 'no_date'
         WHEN fetched_at > CAST(run_date AS DATE) THEN 'future_fetch'
    END AS reason
  FROM ratings
) tagged
WHERE reason IS NOT NULL
