-- Versioned provider attributes: one row per id, distinct attribute tuple and period of
-- consecutive listings of the id; valid_to is the id's next listing without that tuple.
WITH listings AS (
  SELECT DISTINCT provider_id, run_date FROM providers WHERE provider_id IS NOT NULL
),
seq AS (
  SELECT provider_id, run_date, row_number() OVER (PARTITION BY provider_id ORDER BY run_date) AS k
  FROM listings
),
versions AS (
  SELECT DISTINCT provider_id, run_date, display_name, category, website, phone, city
  FROM providers WHERE provider_id IS NOT NULL
),
numbered AS (
  SELECT v.provider_id, v.run_date, v.display_name, v.category, v.website, v.phone, v.city, s.k,
    s.k - row_number() OVER (
      PARTITION BY v.provider_id, v.display_name, v.category, v.website, v.phone, v.city ORDER BY s.k) AS island
  FROM versions v JOIN seq s ON s.provider_id = v.provider_id AND s.run_date = v.run_date
),
periods AS (
  SELECT provider_id, display_name, category, website, phone, city, island,
    min(run_date) AS valid_from, max(k) AS last_k
  FROM numbered
  GROUP BY provider_id, display_name, category, website, phone, city, island
)
SELECT p.provider_id, p.display_name, p.category, p.website, p.phone, p.city, p.valid_from,
  s.run_date AS valid_to, s.run_date IS NULL AS is_current
FROM periods p
LEFT JOIN seq s ON s.provider_id = p.provider_id AND s.k = p.last_k + 1
