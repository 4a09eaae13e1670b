-- Location rows for the places matched in the newest google_places landing, each place
-- resolved to its newest details record (ties: largest values first, NULLs last).
WITH d AS (
  SELECT max(run_date) AS d FROM ratings WHERE source = 'google_places'
),
pairs AS (
  SELECT DISTINCT provider_id, places_id AS place_id
  FROM ratings
  WHERE source = 'google_places' AND run_date = (SELECT d FROM d) AND places_id IS NOT NULL
),
newest AS (
  SELECT place_id, formatted_address, street, city, state, postal_code, lat, lon
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY place_id
      ORDER BY run_date DESC NULLS LAST, formatted_address DESC NULLS LAST, street DESC NULLS LAST,
               city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
               lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM locations
    WHERE place_id IS NOT NULL
  ) ranked
  WHERE rn = 1
)
SELECT p.provider_id, p.place_id, n.formatted_address, n.street, n.city, n.state, n.postal_code, n.lat, n.lon,
  'places_details' AS source, (SELECT d FROM d) AS run_date
FROM pairs p
LEFT JOIN newest n ON n.place_id = p.place_id
