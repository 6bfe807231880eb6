-- Distinct non-NULL information loads per system numbered by (loaded_at, raw_json).
SELECT *, row_number() OVER (PARTITION BY system_url ORDER BY loaded_at, raw_json) AS seq,
       lead(loaded_at) OVER (PARTITION BY system_url ORDER BY loaded_at, raw_json) AS next_loaded_at,
       lead(loaded_at) OVER (PARTITION BY system_url ORDER BY loaded_at, raw_json) IS NULL
         AND count(*) OVER (PARTITION BY system_url) = row_number() OVER (PARTITION BY system_url ORDER BY loaded_at, raw_json) AS is_newest
FROM (SELECT DISTINCT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, loaded_at, raw_json
      FROM station_information_raw WHERE raw_json IS NOT NULL)
