-- The newest google_places landing's rows, as written to its ratings file.
SELECT provider_id, rating, reviews_count, rating_source, places_id, fetched_at
FROM ratings
WHERE source = 'google_places'
  AND run_date = (SELECT max(run_date) FROM ratings WHERE source = 'google_places')
