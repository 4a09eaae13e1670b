-- Newest ratings row of every provider_id over all landed runs.
SELECT provider_id, rating, reviews_count, rating_source, fetched_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY provider_id
    ORDER BY fetched_at DESC NULLS LAST, rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
             rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
  FROM ratings
) ranked
WHERE rn = 1
