-- Daily inferred flow per system next to that day's weather at the system's location.
WITH f AS (
  SELECT system_url, CAST(hour AS DATE) AS day, CAST(sum(departures) AS BIGINT) AS departures,
         CAST(sum(arrivals) AS BIGINT) AS arrivals FROM @net_bike_flow@ GROUP BY 1, 2
), wet AS (
  SELECT feed_url AS weather_url, CAST(observed_at AS DATE) AS day,
         count(*) FILTER (WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm')) / count(*) AS wet_share
  FROM @stg_weather@ WHERE observed_at IS NOT NULL GROUP BY 1, 2
)
SELECT f.system_url, f.day, f.departures, f.arrivals, d.avg_temp_c, d.max_temp_c, wet.wet_share
FROM f LEFT JOIN @_system_weather_location@ l ON l.system_url = f.system_url
LEFT JOIN @weather_daily_by_city@ d ON d.feed_url = l.weather_url AND d.weather_date = f.day
LEFT JOIN wet ON wet.weather_url = l.weather_url AND wet.day = f.day
