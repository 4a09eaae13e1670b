-- First and last listing run, number of runs and of rows per provider.
SELECT provider_id, min(run_date) AS first_run, max(run_date) AS last_run,
  count(DISTINCT run_date) AS runs, count(*) AS rows
FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id
