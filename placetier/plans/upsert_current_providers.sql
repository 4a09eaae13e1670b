-- Current provider table: each id's distinct rows of its newest listing run.
WITH newest AS (
  SELECT provider_id, max(run_date) AS last_seen_run FROM providers
  WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT DISTINCT p.provider_id, p.display_name, p.category, p.website, p.phone, p.city, n.last_seen_run
FROM providers p JOIN newest n ON p.provider_id = n.provider_id AND p.run_date = n.last_seen_run
