-- Newest load per feed against the newest load seen by the last successful build.
WITH newest AS (
  SELECT 'weather' AS feed, max(loaded_at) AS last_loaded_at FROM weather_raw
  UNION ALL SELECT 'station_status', max(loaded_at) FROM station_status_raw
  UNION ALL SELECT 'station_information', max(loaded_at) FROM station_information_raw
), last_run AS (
  SELECT run_id FROM build_runs WHERE outcome = 'success' ORDER BY started_at DESC, run_id DESC LIMIT 1
), baseline AS (
  SELECT feed, max(newest_loaded_at) AS baseline_loaded_at FROM build_runs WHERE run_id IN (SELECT run_id FROM last_run)
  GROUP BY feed
), joined AS (
  SELECT n.feed, n.last_loaded_at, b.baseline_loaded_at,
         n.last_loaded_at IS NOT NULL AND (b.baseline_loaded_at IS NULL OR n.last_loaded_at > b.baseline_loaded_at) AS is_fresh
  FROM newest n LEFT JOIN baseline b USING (feed)
)
SELECT feed, last_loaded_at, baseline_loaded_at, is_fresh, bool_and(is_fresh) OVER () AS all_fresh FROM joined
