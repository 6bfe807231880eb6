-- The ten declared checks with their failure counts.
WITH w AS (SELECT * FROM @stg_weather@),
i AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_information@),
s AS (SELECT * FROM @stg_station_status@),
d AS (SELECT * FROM @mart_weather_daily@),
m AS (SELECT * FROM @mart_station_availability@),
checks AS (
SELECT 'stg_weather' AS model, 'observed_at' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM w WHERE observed_at IS NULL) AS failures
UNION ALL SELECT 'stg_weather', 'loaded_at', 'not_null', (SELECT count(*) FROM w WHERE loaded_at IS NULL)
UNION ALL SELECT 'stg_station_information', 'station_id', 'not_null', (SELECT count(*) FROM i WHERE station_id IS NULL)
UNION ALL SELECT 'stg_station_information', 'station_id', 'unique',
  (SELECT count(*) FROM (SELECT system_url, station_id FROM i WHERE station_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'stg_station_information', 'station_name', 'not_null', (SELECT count(*) FROM i WHERE station_name IS NULL)
UNION ALL SELECT 'stg_station_status', 'station_id', 'not_null', (SELECT count(*) FROM s WHERE station_id IS NULL)
UNION ALL SELECT 'mart_weather_daily', 'weather_date', 'not_null', (SELECT count(*) FROM d WHERE weather_date IS NULL)
UNION ALL SELECT 'mart_weather_daily', 'weather_date', 'unique',
  (SELECT count(*) FROM (SELECT weather_date FROM d WHERE weather_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'mart_station_availability', 'station_id', 'not_null', (SELECT count(*) FROM m WHERE station_id IS NULL)
UNION ALL SELECT 'mart_station_availability', 'station_id', 'unique',
  (SELECT count(*) FROM (SELECT system_url, station_id FROM m WHERE station_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
