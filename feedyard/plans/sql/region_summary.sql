-- Stations, capacity and bikes per region of each system.
WITH info AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_information@
)
SELECT i.system_url, i.region_id, count(*) AS n_stations,
       CAST(coalesce(sum(i.capacity), 0) AS BIGINT) AS total_capacity,
       CAST(coalesce(sum(l.num_bikes_available), 0) AS BIGINT) AS total_bikes,
       CAST(coalesce(sum(l.num_docks_available), 0) AS BIGINT) AS total_docks
FROM info i LEFT JOIN @latest_station_status@ l ON i.system_url = l.system_url AND i.station_id = l.station_id
GROUP BY 1, 2
