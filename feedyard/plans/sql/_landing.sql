-- The three landing tables stacked with the feed they belong to.
SELECT 'weather' AS feed, logical_date, loaded_at, feed_url, raw_json FROM weather_raw
UNION ALL SELECT 'station_status', logical_date, loaded_at, feed_url, raw_json FROM station_status_raw
UNION ALL SELECT 'station_information', logical_date, loaded_at, feed_url, raw_json FROM station_information_raw
