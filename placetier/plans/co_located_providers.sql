-- Pairs of different providers with located rows within 0.05 miles (newest run).
WITH pts AS (
  SELECT DISTINCT provider_id, lat, lon FROM locations
  WHERE run_date = (SELECT max(run_date) FROM providers)
    AND provider_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND CASE WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR isnan(lat) OR isnan(lon)
             THEN error('invalid coordinate') ELSE TRUE END
),
pairs AS (
  SELECT a.provider_id AS provider_a, b.provider_id AS provider_b,
    12742017.6 * asin(sqrt(least(1.0,
      pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) / 1609.344 AS d
  FROM pts a JOIN pts b ON a.provider_id < b.provider_id
)
SELECT provider_a, provider_b, min(d) AS min_distance_mi
FROM pairs WHERE d <= 0.05
GROUP BY provider_a, provider_b
