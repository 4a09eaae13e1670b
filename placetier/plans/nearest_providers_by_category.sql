-- Ten located map rows nearest the centre per category.
WITH map_rows AS (
WITH latest AS (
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
  FROM providers p
  LEFT JOIN latest l ON p.provider_id = l.provider_id
  WHERE p.run_date = (SELECT max(run_date) FROM providers)
),
geo AS (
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
)
SELECT d.provider_id, d.display_name, d.category, d.website, d.phone, d.rating, d.reviews_count, d.tier,
       g.lat, g.lon, g.distance_mi, coalesce(g.distance_mi <= 35, FALSE) AS within_35_miles
FROM directory d
LEFT JOIN geo g ON d.provider_id = g.provider_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY category
    ORDER BY distance_mi ASC NULLS FIRST, provider_id ASC NULLS FIRST, display_name ASC NULLS FIRST,
             lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS INTEGER) AS rank
  FROM map_rows WHERE distance_mi IS NOT NULL
)
SELECT category, rank, provider_id, display_name, tier, distance_mi FROM ranked WHERE rank <= 10
