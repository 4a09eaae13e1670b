-- Five listed providers per category of the newest run, ordered by md5('<id>:17').
WITH listed AS (
  SELECT category, provider_id, min(display_name) AS display_name
  FROM providers
  WHERE run_date = (SELECT max(run_date) FROM providers) AND provider_id IS NOT NULL
  GROUP BY category, provider_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY md5(provider_id || ':17'), provider_id) AS rn
  FROM listed
)
SELECT category, CAST(rn AS INTEGER) AS sample_rank, provider_id, display_name
FROM ranked
WHERE rn <= 5
