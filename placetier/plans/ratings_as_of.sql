-- Latest rating per provider among landings up to the median landed run.
SELECT provider_id, rating, reviews_count, rating_source, fetched_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY provider_id
    ORDER BY fetched_at DESC NULLS LAST, rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
             rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
  FROM ratings
  WHERE run_date <= (SELECT run_date FROM (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS rn, count(*) OVER () AS n
    FROM (SELECT DISTINCT run_date FROM ratings WHERE run_date IS NOT NULL) runs
  ) ranked WHERE rn = (n + 1) // 2)
) ranked
WHERE rn = 1
