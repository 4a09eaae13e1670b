-- Search text of every provider list row: name, city (or Minnesota) and MN,
-- with Unicode white space stripped from both ends.
SELECT provider_id, run_date,
  trim(coalesce(display_name, '') || ' ' ||
       CASE WHEN city IS NULL OR city = '' THEN 'Minnesota' ELSE city END || ' MN',
       chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text_query
FROM providers
