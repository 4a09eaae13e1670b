-- List rows per run missing phone or website before and after filling from found contacts.
WITH found AS (
  SELECT provider_id, run_date, min(website) AS fw, min(phone) AS fp
  FROM place_contacts WHERE provider_id IS NOT NULL GROUP BY provider_id, run_date
),
filled AS (
  SELECT p.run_date, p.phone AS phone_before, p.website AS website_before,
    CASE WHEN p.phone IS NULL OR p.phone = '' THEN coalesce(f.fp, p.phone) ELSE p.phone END AS phone_after,
    CASE WHEN p.website IS NULL OR p.website = '' THEN coalesce(f.fw, p.website) ELSE p.website END AS website_after
  FROM providers p LEFT JOIN found f ON p.provider_id = f.provider_id AND p.run_date = f.run_date
)
SELECT run_date, count(*) AS rows,
  count(*) FILTER (WHERE phone_before IS NULL OR phone_before = '') AS missing_phone_before,
  count(*) FILTER (WHERE website_before IS NULL OR website_before = '') AS missing_website_before,
  count(*) FILTER (WHERE phone_after IS NULL OR phone_after = '') AS missing_phone_after,
  count(*) FILTER (WHERE website_after IS NULL OR website_after = '') AS missing_website_after
FROM filled GROUP BY run_date
