-- Per list run: list rows, distinct ids, landed ratings, located rows, contact rows.
WITH lists AS (
  SELECT run_date, count(*) AS list_rows, count(DISTINCT provider_id) AS providers FROM providers GROUP BY run_date
),
rated AS (SELECT run_date, count(*) AS n FROM ratings WHERE source = 'google_places' GROUP BY run_date),
located AS (SELECT run_date, count(*) AS n FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY run_date),
found AS (SELECT run_date, count(*) AS n FROM place_contacts GROUP BY run_date)
SELECT l.run_date, l.list_rows, l.providers, coalesce(r.n, 0) AS rated_rows, coalesce(g.n, 0) AS located_rows,
  coalesce(f.n, 0) AS contact_rows
FROM lists l
LEFT JOIN rated r ON r.run_date = l.run_date
LEFT JOIN located g ON g.run_date = l.run_date
LEFT JOIN found f ON f.run_date = l.run_date
