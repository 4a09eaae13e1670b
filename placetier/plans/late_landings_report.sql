-- Per landing partition: rows, late rows, largest lag in days and undated rows.
SELECT source, run_date, count(*) AS rows,
  count(*) FILTER (WHERE fetched_at < CAST(run_date AS DATE)) AS late_rows,
  CAST(max(CAST(run_date AS DATE) - fetched_at) FILTER (WHERE fetched_at < CAST(run_date AS DATE)) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE fetched_at IS NULL) AS null_fetched
FROM ratings
GROUP BY source, run_date
