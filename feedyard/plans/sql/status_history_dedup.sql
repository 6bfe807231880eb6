-- Distinct station reports with the span of loads that carried them.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, last_reported_at, num_bikes_available,
       num_ebikes_available, num_docks_available, is_renting, is_returning,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS n_rows
FROM @stg_station_status@ WHERE station_id IS NOT NULL GROUP BY ALL
