-- Time-weighted share of each UTC day a station was renting.
WITH r AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_status@
  WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
), k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY system_url, station_id, loaded_at
      ORDER BY last_reported_at IS NULL DESC, last_reported_at DESC, num_bikes_available DESC,
               num_docks_available DESC NULLS LAST, is_renting DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
), held AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at) AS until FROM k
), pieces AS (
  SELECT h.*, d.day,
         epoch_us(least(until, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(loaded_at, CAST(d.day AS TIMESTAMP))) AS us
  FROM held h, LATERAL (SELECT CAST(unnest(generate_series(CAST(h.loaded_at AS DATE), CAST(h.until AS DATE), INTERVAL 1 DAY)) AS DATE) AS day) d
  WHERE until IS NOT NULL
), daily AS (
  SELECT system_url, station_id, day, sum(us) AS covered, sum(CASE WHEN is_renting THEN us ELSE 0 END) AS renting,
         sum(CASE WHEN is_renting IS NULL THEN us ELSE 0 END) AS unknown
  FROM pieces WHERE us > 0 GROUP BY 1, 2, 3
)
SELECT system_url, station_id, day, covered / 1e6 AS covered_s, renting / 1e6 AS renting_s,
       CASE WHEN covered - unknown > 0 THEN renting / (covered - unknown) END AS uptime_share
FROM daily
