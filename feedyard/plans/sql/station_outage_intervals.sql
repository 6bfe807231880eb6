-- Maximal runs of load times at which a station was not renting.
WITH p AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, loaded_at, bool_and(NOT is_renting) AS out
  FROM @stg_station_status@ WHERE station_id IS NOT NULL AND is_renting IS NOT NULL GROUP BY 1, 2, 3
), f AS (
  SELECT *, lead(loaded_at) OVER w AS next_at,
         CASE WHEN lag(out) OVER w IS NULL OR lag(out) OVER w <> out THEN 1 ELSE 0 END AS new_run
  FROM p WINDOW w AS (PARTITION BY system_url, station_id ORDER BY loaded_at)
), r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT system_url, station_id, min(loaded_at) AS started_at, arg_max_null(next_at, loaded_at) AS ended_at, count(*) AS n_loads
FROM r WHERE out GROUP BY system_url, station_id, run
