-- Landed ratings numbered from newest to oldest within each provider.
SELECT *,
  row_number() OVER (
    PARTITION BY provider_id
    ORDER BY fetched_at DESC NULLS LAST, rating_source NULLS FIRST, places_id NULLS FIRST, rating NULLS FIRST,
             reviews_count NULLS FIRST, source NULLS FIRST, run_date NULLS FIRST
  ) AS rn
FROM ratings
