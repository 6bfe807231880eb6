-- Every listed station of each system's newest information load with its latest status.
WITH info AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_information@
), latest AS (SELECT * FROM @latest_station_status@)
SELECT i.system_url, i.station_id, i.station_name, i.latitude, i.longitude, i.capacity,
       l.num_bikes_available, l.num_ebikes_available, l.num_docks_available, l.is_renting, l.last_reported_at,
       CAST(round(CAST(100 * l.num_bikes_available AS DECIMAL(38, 10)) / nullif(i.capacity, 0), 1) AS DOUBLE) AS pct_bikes_available
FROM info i LEFT JOIN latest l ON i.system_url = l.system_url AND i.station_id = l.station_id
