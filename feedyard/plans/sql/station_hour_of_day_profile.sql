-- Mean bikes per station and hour of day.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, CAST(hour(logical_date) AS INTEGER) AS hour_of_day,
       count(*) AS n_rows, avg(num_bikes_available) AS avg_bikes
FROM @stg_station_status@ WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL GROUP BY 1, 2, 3
