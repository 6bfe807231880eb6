-- Feed URLs lagging the newest load of their table by over twice the interval.
WITH per_url AS (
  SELECT feed, feed_url, max(loaded_at) AS last_loaded_at FROM @_landing@ GROUP BY 1, 2
), lagged AS (
  SELECT *, CASE WHEN last_loaded_at IS NOT NULL
                 THEN (epoch_us(max(last_loaded_at) OVER (PARTITION BY feed)) - epoch_us(last_loaded_at)) / 1e6 END AS lag_s
  FROM per_url
)
SELECT feed, feed_url, last_loaded_at, lag_s,
       last_loaded_at IS NULL OR lag_s > 2 * CASE feed WHEN 'weather' THEN 3600 WHEN 'station_status' THEN 900 ELSE 86400 END AS is_stale
FROM lagged
