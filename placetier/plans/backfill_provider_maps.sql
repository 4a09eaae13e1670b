-- Provider map of every list run over the full history, leaving out runs with an impossible coordinate.
WITH failed AS (
  SELECT DISTINCT run_date FROM locations
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND (lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR isnan(lat) OR isnan(lon))
),
latest AS (
  SELECT provider_id, rating, reviews_count
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider_id
      ORDER BY fetched_at DESC NULLS LAST, rating_source ASC NULLS FIRST, places_id ASC NULLS FIRST,
               rating ASC NULLS FIRST, reviews_count ASC NULLS FIRST) AS rn
    FROM ratings
  ) ranked
  WHERE rn = 1
),
directory AS (
  SELECT p.provider_id, p.display_name, p.category, p.website, p.phone, l.rating, l.reviews_count,
         CASE WHEN l.rating >= 3.8 AND l.reviews_count >= 30 THEN 'Gold'
              WHEN l.rating >= 3.0 AND (l.rating < 3.8 OR l.reviews_count < 30) THEN 'Silver'
              ELSE 'Bronze' END AS tier
  , p.run_date
  FROM providers p
  LEFT JOIN latest l ON p.provider_id = l.provider_id
  WHERE p.run_date NOT IN (SELECT run_date FROM failed)
),
geo AS (
  SELECT provider_id, run_date, lat, lon,
         12742017.6 * asin(sqrt(least(1.0,
           pow(sin(radians(44.9778 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(44.9778)) * pow(sin(radians(-93.2650 - lon) / 2), 2))))
         / 1609.344 AS distance_mi
  FROM locations
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND run_date NOT IN (SELECT run_date FROM failed)
)
SELECT d.provider_id, d.display_name, d.category, d.website, d.phone, d.rating, d.reviews_count, d.tier,
       g.lat, g.lon, g.distance_mi, coalesce(g.distance_mi <= 35, FALSE) AS within_35_miles, d.run_date
FROM directory d
LEFT JOIN geo g ON d.provider_id = g.provider_id AND d.run_date = g.run_date
