-- Hourly bike and dock statistics per station.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, date_trunc('hour', logical_date) AS hour,
       count(*) AS n_rows, avg(num_bikes_available) AS avg_bikes, min(num_bikes_available) AS min_bikes,
       max(num_bikes_available) AS max_bikes, avg(num_docks_available) AS avg_docks
FROM @stg_station_status@ WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL GROUP BY 1, 2, 3
