-- Ids listed two or more times in a run, with their number of distinct versions.
WITH versions AS (
  SELECT run_date, provider_id, display_name, category, website, phone, city, count(*) AS n
  FROM providers WHERE provider_id IS NOT NULL
  GROUP BY ALL
)
SELECT run_date, provider_id, sum(n)::BIGINT AS rows, count(*) AS variants
FROM versions GROUP BY run_date, provider_id HAVING sum(n) >= 2
