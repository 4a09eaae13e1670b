-- Ids with two or more located rows in a run, and their distinct places.
SELECT run_date, provider_id, count(*) AS located_rows, count(DISTINCT place_id) AS distinct_places
FROM locations
WHERE provider_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY run_date, provider_id HAVING count(*) >= 2
