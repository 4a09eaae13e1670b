-- Located rows of the newest run with their haversine distance (miles) from the centre.
SELECT provider_id, lat, lon,
       12742017.6 * asin(sqrt(least(1.0,
         pow(sin(radians(44.9778 - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(44.9778)) * pow(sin(radians(-93.2650 - lon) / 2), 2))))
       / 1609.344 AS distance_mi
FROM locations
WHERE run_date = (SELECT max(run_date) FROM providers)
  AND lat IS NOT NULL AND lon IS NOT NULL
  AND CASE WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR isnan(lat) OR isnan(lon)
           THEN error('invalid coordinate') ELSE TRUE END
