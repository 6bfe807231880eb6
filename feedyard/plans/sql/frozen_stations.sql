-- Runs of identical consecutive kept reports lasting at least a day.
WITH k AS (SELECT * FROM @_kept_reports@),
flagged AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER w IS NULL
                   OR num_bikes_available IS DISTINCT FROM lag(num_bikes_available) OVER w
                   OR num_docks_available IS DISTINCT FROM lag(num_docks_available) OVER w
                   OR last_reported_at IS DISTINCT FROM lag(last_reported_at) OVER w THEN 1 ELSE 0 END AS new_run
  FROM k WINDOW w AS (PARTITION BY system_url, station_id ORDER BY loaded_at)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
)
SELECT system_url, station_id, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS n_loads,
       any_value(num_bikes_available) AS num_bikes_available, any_value(last_reported_at) AS last_reported_at
FROM runs GROUP BY system_url, station_id, run
HAVING epoch_us(max(loaded_at)) - epoch_us(min(loaded_at)) >= 86400000000
