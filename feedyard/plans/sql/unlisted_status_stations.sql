-- Reporting stations missing from their system's newest station list.
SELECT l.system_url, l.station_id, l.loaded_at, l.num_bikes_available
FROM @latest_station_status@ l
WHERE NOT EXISTS (SELECT 1 FROM @stg_station_information@ i
                  WHERE regexp_replace(i.feed_url, '/[^/]*$', '') = l.system_url AND i.station_id = l.station_id)
