-- Daily weather summary; means are exact and rounded half away from zero.
WITH w AS (SELECT * FROM @stg_weather@),
sums AS (
  SELECT CAST(observed_at AS DATE) AS weather_date,
         count(*) AS observation_count,
         sum(CAST(round(temp_c * 1000000) AS HUGEINT)) AS t_s, count(temp_c) AS t_n,
         min(temp_min_c) AS min_temp_c, max(temp_max_c) AS max_temp_c,
         sum(CAST(humidity_pct AS HUGEINT)) AS h_s, count(humidity_pct) AS h_n,
         sum(CAST(round(wind_speed_ms * 1000000) AS HUGEINT)) AS w_s, count(wind_speed_ms) AS w_n,
         sum(CAST(pressure_hpa AS HUGEINT)) AS p_s, count(pressure_hpa) AS p_n,
         max(loaded_at) AS last_loaded_at
  FROM w GROUP BY 1
)
SELECT weather_date,
       CAST(observation_count AS BIGINT) AS observation_count,
       CASE WHEN t_n > 0 THEN sign(t_s) * ((2 * abs(t_s) * 10 + t_n * 1000000) // (2 * t_n * 1000000)) / 10.0 END AS avg_temp_c,
       min_temp_c, max_temp_c,
       CAST(CASE WHEN h_n > 0 THEN sign(h_s) * ((2 * abs(h_s) + h_n) // (2 * h_n)) END AS BIGINT) AS avg_humidity_pct,
       CASE WHEN w_n > 0 THEN sign(w_s) * ((2 * abs(w_s) * 10 + w_n * 1000000) // (2 * w_n * 1000000)) / 10.0 END AS avg_wind_speed_ms,
       CAST(CASE WHEN p_n > 0 THEN sign(p_s) * ((2 * abs(p_s) + p_n) // (2 * p_n)) END AS BIGINT) AS avg_pressure_hpa,
       last_loaded_at
FROM sums
