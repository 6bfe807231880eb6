-- Departures under each weather condition against the mean of their system and hour of day.
WITH flow AS (
  SELECT *, avg(departures) OVER (PARTITION BY system_url, hour(hour)) AS usual FROM @hourly_system_flow@
), weather AS (
  SELECT feed_url AS weather_url, logical_date AS hour, weather_main AS condition FROM @stg_weather@
  QUALIFY row_number() OVER (PARTITION BY feed_url, logical_date ORDER BY loaded_at DESC NULLS LAST, weather_main NULLS LAST) = 1
)
SELECT system_url, condition, count(*) AS n_hours, CAST(sum(departures) AS BIGINT) AS departures,
       sum(usual) AS usual_departures, sum(departures) / nullif(sum(usual), 0) - 1 AS effect
FROM flow LEFT JOIN @_system_weather_location@ USING (system_url) LEFT JOIN weather USING (weather_url, hour)
GROUP BY ALL
