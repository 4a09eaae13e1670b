-- Ids added, removed or changed between the two newest lists.
WITH runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date DESC) AS k
  FROM (SELECT DISTINCT run_date FROM providers WHERE run_date IS NOT NULL) r
),
r2 AS (SELECT run_date FROM runs WHERE k = 1),
r1 AS (SELECT run_date FROM runs WHERE k = 2),
versions AS (
  SELECT provider_id, display_name, category, website, phone, city,
    bool_or(run_date = (SELECT run_date FROM r1)) AS in_before,
    bool_or(run_date = (SELECT run_date FROM r2)) AS in_after
  FROM providers
  WHERE provider_id IS NOT NULL AND run_date IN ((SELECT run_date FROM r1), (SELECT run_date FROM r2))
  GROUP BY ALL
),
per_id AS (
  SELECT provider_id, bool_or(in_before) AS b, bool_or(in_after) AS a, bool_or(in_before <> in_after) AS diff
  FROM versions GROUP BY provider_id
)
SELECT provider_id,
  CASE WHEN NOT b THEN 'added' WHEN NOT a THEN 'removed' ELSE 'changed' END AS change
FROM per_id WHERE NOT b OR NOT a OR diff
