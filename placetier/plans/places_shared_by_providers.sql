-- Places matched by two or more distinct providers.
SELECT places_id, count(DISTINCT provider_id) AS providers, count(*) AS rows, max(fetched_at) AS last_fetched_at
FROM ratings
WHERE provider_id IS NOT NULL AND places_id IS NOT NULL
GROUP BY places_id
HAVING count(DISTINCT provider_id) >= 2
