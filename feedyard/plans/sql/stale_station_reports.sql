-- Latest reports without a report time or over an hour older than their load.
SELECT system_url, station_id, loaded_at, last_reported_at,
       CASE WHEN last_reported_at IS NOT NULL THEN (epoch_us(loaded_at) - epoch_us(last_reported_at)) / 1e6 END AS staleness_s
FROM @latest_station_status@
WHERE last_reported_at IS NULL OR epoch_us(loaded_at) - epoch_us(last_reported_at) > 3600000000
