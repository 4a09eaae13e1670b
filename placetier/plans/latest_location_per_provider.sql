-- Each id's located rows of its newest located run.
WITH located AS (
  SELECT provider_id, run_date, place_id, lat, lon FROM locations
  WHERE provider_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT provider_id, run_date, place_id, lat, lon FROM located l
WHERE run_date = (SELECT max(run_date) FROM located m WHERE m.provider_id = l.provider_id)
