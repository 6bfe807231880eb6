-- Fifteen-minute windows of load time per bike system.
SELECT system_url, make_timestamp((epoch_us(loaded_at) // 900000000) * 900000000) AS window_start,
       count(*) AS n_loads,
       CAST(sum(coalesce(json_array_length(json_extract(raw_json, '$.data.stations')), 0)) AS BIGINT) AS n_elements,
       CAST(sum(load_bikes) AS BIGINT) AS total_bikes
FROM (SELECT b.*, s.raw_json FROM @_load_bikes@ b
      JOIN (SELECT DISTINCT loaded_at, feed_url, raw_json FROM station_status_raw) s USING (loaded_at, feed_url)) x
GROUP BY 1, 2
