-- Flattened status rows without a station id.
SELECT logical_date, loaded_at, feed_url, feed_last_updated_at, num_bikes_available, num_docks_available, last_reported_at
FROM @stg_station_status@ WHERE station_id IS NULL
