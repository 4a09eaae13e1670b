-- The newest run's provider list, five columns, no deduplication.
SELECT provider_id, display_name, category, website, phone
FROM providers
WHERE run_date = (SELECT max(run_date) FROM providers)
