-- Newest run's list rows with missing (NULL or empty) phone and website filled
-- from the smallest value found for the same provider in that run.
WITH d AS (SELECT max(run_date) AS d FROM providers),
found AS (
  SELECT provider_id, min(website) AS found_website, min(phone) AS found_phone
  FROM place_contacts
  WHERE run_date = (SELECT d FROM d) AND provider_id IS NOT NULL
  GROUP BY provider_id
)
SELECT p.provider_id, p.display_name, p.category,
       CASE WHEN p.website IS NULL OR p.website = '' THEN coalesce(f.found_website, p.website) ELSE p.website END AS website,
       CASE WHEN p.phone IS NULL OR p.phone = '' THEN coalesce(f.found_phone, p.phone) ELSE p.phone END AS phone,
       p.city, p.run_date
FROM providers p
LEFT JOIN found f ON p.provider_id = f.provider_id
WHERE p.run_date = (SELECT d FROM d)
