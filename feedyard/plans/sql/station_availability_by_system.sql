-- Current totals per system from the availability rows.
WITH info AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_information@
), rows AS (
  SELECT i.system_url, i.capacity, l.station_id IS NOT NULL AS has_status, l.num_bikes_available,
         l.num_ebikes_available, l.num_docks_available, l.is_renting
  FROM info i LEFT JOIN @latest_station_status@ l ON i.system_url = l.system_url AND i.station_id = l.station_id
)
SELECT system_url, count(*) AS n_stations, count(*) FILTER (WHERE has_status) AS n_with_status,
       CAST(coalesce(sum(capacity), 0) AS BIGINT) AS total_capacity,
       CAST(coalesce(sum(num_bikes_available), 0) AS BIGINT) AS total_bikes,
       CAST(coalesce(sum(num_ebikes_available), 0) AS BIGINT) AS total_ebikes,
       CAST(coalesce(sum(num_docks_available), 0) AS BIGINT) AS total_docks,
       count(*) FILTER (WHERE num_bikes_available = 0) AS n_empty,
       count(*) FILTER (WHERE num_docks_available = 0) AS n_full,
       count(*) FILTER (WHERE NOT is_renting) AS n_not_renting
FROM rows GROUP BY 1
