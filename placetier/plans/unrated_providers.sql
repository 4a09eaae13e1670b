-- Providers of the newest list with no ratings row at all.
SELECT provider_id, count(*) AS rows
FROM providers p
WHERE run_date = (SELECT max(run_date) FROM providers) AND provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.provider_id = p.provider_id)
GROUP BY provider_id
