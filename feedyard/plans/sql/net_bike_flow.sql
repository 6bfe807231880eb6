-- Departures and arrivals per station and hour from consecutive kept reports.
WITH r AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_status@
  WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY system_url, station_id, loaded_at
      ORDER BY last_reported_at IS NULL DESC, last_reported_at DESC, num_bikes_available DESC,
               num_docks_available DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
), steps AS (
  SELECT system_url, station_id, date_trunc('hour', loaded_at) AS hour,
         num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at) AS delta
  FROM kept
)
SELECT system_url, station_id, hour,
       CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT) AS departures,
       CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS arrivals,
       count(*) AS n_steps
FROM steps WHERE delta IS NOT NULL GROUP BY 1, 2, 3
