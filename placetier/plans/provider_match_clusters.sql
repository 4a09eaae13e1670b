-- Provider ids linked through shared matched places, grouped into connected components.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT places_id, provider_id FROM ratings
  WHERE provider_id IS NOT NULL AND places_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.provider_id AS src, b.provider_id AS dst
  FROM pairs a JOIN pairs b ON a.places_id = b.places_id AND a.provider_id <> b.provider_id
),
reach(node, start) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, r.start FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (
  SELECT node, min(start) AS cluster_id FROM reach GROUP BY node
),
sizes AS (
  SELECT cluster_id, count(*) AS size FROM labels GROUP BY cluster_id
)
SELECT l.node AS provider_id, l.cluster_id, s.size
FROM labels l JOIN sizes s USING (cluster_id)
WHERE s.size >= 2
