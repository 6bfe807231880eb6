-- Time-weighted bikes per station and UTC day; each kept report holds until the next.
WITH k AS (SELECT * FROM @_kept_reports@),
held AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at) AS until FROM k
), pieces AS (
  SELECT h.*, d.day,
         epoch_us(least(until, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(loaded_at, CAST(d.day AS TIMESTAMP))) AS us
  FROM held h, LATERAL (SELECT CAST(unnest(generate_series(CAST(h.loaded_at AS DATE), CAST(h.until AS DATE), INTERVAL 1 DAY)) AS DATE) AS day) d
  WHERE until IS NOT NULL
)
SELECT system_url, station_id, day, sum(us) / 1e6 AS covered_s, sum(us * num_bikes_available) / sum(us) AS avg_bikes,
       sum(CASE WHEN num_bikes_available <= 0 THEN us ELSE 0 END) / 1e6 AS empty_s,
       sum(CASE WHEN num_docks_available = 0 THEN us ELSE 0 END) / 1e6 AS full_s
FROM pieces WHERE us > 0 GROUP BY 1, 2, 3
