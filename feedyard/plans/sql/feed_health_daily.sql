-- Loads, late loads, empty payloads and the worst delay per feed URL and day.
SELECT feed, feed_url, CAST(logical_date AS DATE) AS load_date, count(*) AS n_loads,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(logical_date)) / 1e6 >
             CASE feed WHEN 'weather' THEN 3600 WHEN 'station_status' THEN 900 ELSE 86400 END) AS n_late,
       count(*) FILTER (WHERE raw_json IS NULL) AS n_null_payloads,
       max((epoch_us(loaded_at) - epoch_us(logical_date)) / 1e6) AS max_delay_s
FROM @_landing@ GROUP BY 1, 2, 3
