-- Rated ids that appear on no provider list.
SELECT provider_id, count(*) AS rows, max(fetched_at) AS last_fetched_at
FROM ratings r
WHERE provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = r.provider_id)
GROUP BY provider_id
