-- One row per location and observation time, keeping the newest load.
SELECT feed_url, observed_at, loaded_at, temp_c, temp_min_c, temp_max_c, humidity_pct, pressure_hpa, wind_speed_ms,
       weather_main, n_copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY feed_url, observed_at) AS n_copies,
         row_number() OVER (PARTITION BY feed_url, observed_at ORDER BY loaded_at DESC NULLS LAST,
           logical_date DESC NULLS LAST, temp_c DESC NULLS LAST, temp_min_c DESC NULLS LAST, temp_max_c DESC NULLS LAST,
           humidity_pct DESC NULLS LAST, pressure_hpa DESC NULLS LAST, wind_speed_ms DESC NULLS LAST,
           weather_main DESC NULLS LAST) AS rn
  FROM @stg_weather@ WHERE observed_at IS NOT NULL)
WHERE rn = 1
