-- Every status load with the newest weather observation of its system's location known at load time.
WITH l AS (SELECT b.*, w.weather_url FROM @_load_bikes@ b LEFT JOIN @_system_weather_location@ w USING (system_url)),
o AS (SELECT feed_url AS weather_url, observed_at, loaded_at, temp_c, weather_main FROM @stg_weather@ WHERE observed_at IS NOT NULL),
m AS (
  SELECT l.system_url, l.loaded_at AS status_loaded_at, l.load_bikes, o.observed_at, o.temp_c, o.weather_main,
         row_number() OVER (PARTITION BY l.rowid ORDER BY o.observed_at DESC NULLS LAST, o.loaded_at DESC NULLS LAST,
                            o.temp_c DESC NULLS LAST, o.weather_main DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM l) l
  LEFT JOIN o ON o.weather_url = l.weather_url AND o.observed_at <= l.loaded_at
)
SELECT system_url, status_loaded_at, load_bikes, observed_at, temp_c, weather_main FROM m WHERE rn = 1
