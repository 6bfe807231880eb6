-- Daily e-bike share of available bikes per system.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, CAST(logical_date AS DATE) AS day,
       CAST(coalesce(sum(num_bikes_available), 0) AS BIGINT) AS total_bikes,
       CAST(coalesce(sum(num_ebikes_available), 0) AS BIGINT) AS total_ebikes,
       CASE WHEN coalesce(sum(num_bikes_available), 0) <> 0
            THEN coalesce(sum(num_ebikes_available), 0) / sum(num_bikes_available) END AS ebike_share
FROM @stg_station_status@ GROUP BY 1, 2
