-- One report per station and load time: newest report time (NULL first), most bikes, most docks.
SELECT * EXCLUDE (rn) FROM (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, loaded_at, num_bikes_available,
         num_docks_available, last_reported_at,
         row_number() OVER (PARTITION BY regexp_replace(feed_url, '/[^/]*$', ''), station_id, loaded_at
           ORDER BY last_reported_at IS NULL DESC, last_reported_at DESC, num_bikes_available DESC,
                    num_docks_available DESC NULLS LAST) AS rn
  FROM @stg_station_status@ WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL)
WHERE rn = 1
