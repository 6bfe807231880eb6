-- Landing rows appended more than one feed interval after their slot.
SELECT feed, feed_url, logical_date, loaded_at, (epoch_us(loaded_at) - epoch_us(logical_date)) / 1e6 AS delay_s
FROM @_landing@
WHERE logical_date IS NOT NULL AND loaded_at IS NOT NULL
  AND (epoch_us(loaded_at) - epoch_us(logical_date)) / 1e6 >
      CASE feed WHEN 'weather' THEN 3600 WHEN 'station_status' THEN 900 ELSE 86400 END
