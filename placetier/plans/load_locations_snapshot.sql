-- Typed locations rows of the newest list run.
SELECT provider_id, place_id, formatted_address, street, city, state, postal_code, lat, lon, source, run_date
FROM locations
WHERE run_date = (SELECT max(run_date) FROM providers)
