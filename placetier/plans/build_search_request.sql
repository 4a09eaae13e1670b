-- Search request body of every provider list row: text plus a 50 km bias circle.
SELECT provider_id, run_date,
  {'textQuery': trim(coalesce(display_name, '') || ' ' ||
       CASE WHEN city IS NULL OR city = '' THEN 'Minnesota' ELSE city END || ' MN',
       chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)),
   'locationBias': {'circle': {'center': {'latitude': CAST(44.9778 AS DOUBLE), 'longitude': CAST(-93.2650 AS DOUBLE)},
                               'radius': CAST(50000 AS INTEGER)}}} AS request
FROM providers
