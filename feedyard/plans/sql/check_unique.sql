-- Station ids listed more than once in a system's newest information load.
SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, count(*) AS n_records
FROM @stg_station_information@
WHERE station_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
