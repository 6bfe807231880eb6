-- Daily reporting and availability indicators per system.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, CAST(logical_date AS DATE) AS day,
       count(*) AS n_reports, count(DISTINCT station_id) AS n_stations, avg(num_bikes_available) AS avg_bikes,
       CASE WHEN count(num_bikes_available) > 0
            THEN count(*) FILTER (WHERE num_bikes_available = 0) / count(num_bikes_available) END AS zero_bike_share,
       CASE WHEN count(is_renting) > 0
            THEN count(*) FILTER (WHERE NOT is_renting) / count(is_renting) END AS not_renting_share
FROM @stg_station_status@ GROUP BY 1, 2
