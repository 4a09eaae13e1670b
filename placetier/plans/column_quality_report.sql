-- Rows, NULLs and blank strings of every column of the five input tables.
SELECT 'providers' AS table_name, 'provider_id' AS column_name, count(*) AS rows, count(*) - count(provider_id) AS nulls, count(*) FILTER (WHERE length(trim(provider_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'display_name' AS column_name, count(*) AS rows, count(*) - count(display_name) AS nulls, count(*) FILTER (WHERE length(trim(display_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(*) FILTER (WHERE length(trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'website' AS column_name, count(*) AS rows, count(*) - count(website) AS nulls, count(*) FILTER (WHERE length(trim(website, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) - count(phone) AS nulls, count(*) FILTER (WHERE length(trim(phone, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls, count(*) FILTER (WHERE length(trim(city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'run_date' AS column_name, count(*) AS rows, count(*) - count(run_date) AS nulls, count(*) FILTER (WHERE length(trim(run_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM providers
UNION ALL
SELECT 'ratings' AS table_name, 'provider_id' AS column_name, count(*) AS rows, count(*) - count(provider_id) AS nulls, count(*) FILTER (WHERE length(trim(provider_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'rating' AS column_name, count(*) AS rows, count(*) - count(rating) AS nulls, CAST(0 AS BIGINT) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'reviews_count' AS column_name, count(*) AS rows, count(*) - count(reviews_count) AS nulls, CAST(0 AS BIGINT) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'rating_source' AS column_name, count(*) AS rows, count(*) - count(rating_source) AS nulls, count(*) FILTER (WHERE length(trim(rating_source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'places_id' AS column_name, count(*) AS rows, count(*) - count(places_id) AS nulls, count(*) FILTER (WHERE length(trim(places_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'fetched_at' AS column_name, count(*) AS rows, count(*) - count(fetched_at) AS nulls, CAST(0 AS BIGINT) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, count(*) FILTER (WHERE length(trim(source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'run_date' AS column_name, count(*) AS rows, count(*) - count(run_date) AS nulls, count(*) FILTER (WHERE length(trim(run_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM ratings
UNION ALL
SELECT 'search_responses' AS table_name, 'request_id' AS column_name, count(*) AS rows, count(*) - count(request_id) AS nulls, CAST(0 AS BIGINT) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'provider_id' AS column_name, count(*) AS rows, count(*) - count(provider_id) AS nulls, count(*) FILTER (WHERE length(trim(provider_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'run_date' AS column_name, count(*) AS rows, count(*) - count(run_date) AS nulls, count(*) FILTER (WHERE length(trim(run_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'text_query' AS column_name, count(*) AS rows, count(*) - count(text_query) AS nulls, count(*) FILTER (WHERE length(trim(text_query, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'requested_at' AS column_name, count(*) AS rows, count(*) - count(requested_at) AS nulls, CAST(0 AS BIGINT) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'http_status' AS column_name, count(*) AS rows, count(*) - count(http_status) AS nulls, CAST(0 AS BIGINT) AS empties FROM search_responses
UNION ALL
SELECT 'search_responses' AS table_name, 'body' AS column_name, count(*) AS rows, count(*) - count(body) AS nulls, count(*) FILTER (WHERE length(trim(body, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM search_responses
UNION ALL
SELECT 'locations' AS table_name, 'provider_id' AS column_name, count(*) AS rows, count(*) - count(provider_id) AS nulls, count(*) FILTER (WHERE length(trim(provider_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'place_id' AS column_name, count(*) AS rows, count(*) - count(place_id) AS nulls, count(*) FILTER (WHERE length(trim(place_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'formatted_address' AS column_name, count(*) AS rows, count(*) - count(formatted_address) AS nulls, count(*) FILTER (WHERE length(trim(formatted_address, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'street' AS column_name, count(*) AS rows, count(*) - count(street) AS nulls, count(*) FILTER (WHERE length(trim(street, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls, count(*) FILTER (WHERE length(trim(city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) - count(state) AS nulls, count(*) FILTER (WHERE length(trim(state, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'postal_code' AS column_name, count(*) AS rows, count(*) - count(postal_code) AS nulls, count(*) FILTER (WHERE length(trim(postal_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'lat' AS column_name, count(*) AS rows, count(*) - count(lat) AS nulls, CAST(0 AS BIGINT) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'lon' AS column_name, count(*) AS rows, count(*) - count(lon) AS nulls, CAST(0 AS BIGINT) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, count(*) FILTER (WHERE length(trim(source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'run_date' AS column_name, count(*) AS rows, count(*) - count(run_date) AS nulls, count(*) FILTER (WHERE length(trim(run_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM locations
UNION ALL
SELECT 'place_contacts' AS table_name, 'provider_id' AS column_name, count(*) AS rows, count(*) - count(provider_id) AS nulls, count(*) FILTER (WHERE length(trim(provider_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM place_contacts
UNION ALL
SELECT 'place_contacts' AS table_name, 'place_id' AS column_name, count(*) AS rows, count(*) - count(place_id) AS nulls, count(*) FILTER (WHERE length(trim(place_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM place_contacts
UNION ALL
SELECT 'place_contacts' AS table_name, 'website' AS column_name, count(*) AS rows, count(*) - count(website) AS nulls, count(*) FILTER (WHERE length(trim(website, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM place_contacts
UNION ALL
SELECT 'place_contacts' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) - count(phone) AS nulls, count(*) FILTER (WHERE length(trim(phone, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM place_contacts
UNION ALL
SELECT 'place_contacts' AS table_name, 'run_date' AS column_name, count(*) AS rows, count(*) - count(run_date) AS nulls, count(*) FILTER (WHERE length(trim(run_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 0) AS empties FROM place_contacts
