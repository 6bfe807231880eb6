-- Status loads whose feed time did not pass what strictly earlier loads showed.
WITH r AS (
  SELECT feed_url, logical_date, loaded_at,
         TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(json_extract_string(raw_json, '$.last_updated') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS feed_last_updated_at
  FROM station_status_raw WHERE raw_json IS NOT NULL
), p AS (
  SELECT r.*, (SELECT max(e.feed_last_updated_at) FROM r e
               WHERE e.feed_url = r.feed_url AND e.loaded_at < r.loaded_at) AS prior_max_updated_at
  FROM r WHERE feed_last_updated_at IS NOT NULL
)
SELECT feed_url, logical_date, loaded_at, feed_last_updated_at, prior_max_updated_at
FROM p WHERE prior_max_updated_at IS NOT NULL AND feed_last_updated_at <= prior_max_updated_at
