-- Location rows failing a check, with the first failed check.
SELECT * FROM (
  SELECT *,
    CASE WHEN lat IS NULL AND lon IS NULL THEN 'no_coordinates'
         WHEN lat IS NULL OR lon IS NULL THEN 'one_coordinate'
         WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR isnan(lat) OR isnan(lon) THEN 'out_of_range'
         WHEN lat = 0 AND lon = 0 THEN 'null_island'
    END AS reason
  FROM locations
) tagged WHERE reason IS NOT NULL
