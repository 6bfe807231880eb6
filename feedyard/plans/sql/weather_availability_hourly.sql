-- Hourly bikes per system next to that hour's weather at the system's location.
WITH h AS (
  SELECT system_url, date_trunc('hour', logical_date) AS hour, count(*) AS n_loads, avg(load_bikes) AS avg_load_bikes
  FROM @_load_bikes@ GROUP BY 1, 2
), w AS (
  SELECT feed_url AS weather_url, logical_date AS hour, count(*) AS n, avg(temp_c) AS t, avg(wind_speed_ms) AS ws
  FROM @stg_weather@ GROUP BY 1, 2
)
SELECT h.system_url, h.hour, h.n_loads, h.avg_load_bikes, CAST(coalesce(w.n, 0) AS BIGINT) AS n_weather_rows,
       w.t AS avg_temp_c, w.ws AS avg_wind_speed_ms
FROM h LEFT JOIN @_system_weather_location@ l ON l.system_url = h.system_url
LEFT JOIN w ON w.weather_url = l.weather_url AND w.hour = h.hour
