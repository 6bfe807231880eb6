-- One row per station element of every status load.
WITH elements AS (
  SELECT logical_date, loaded_at, feed_url,
         json_extract_string(raw_json, '$.last_updated') AS last_updated,
         unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS e
  FROM station_status_raw
)
SELECT
  logical_date,
  loaded_at,
  feed_url,
  TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(last_updated AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS feed_last_updated_at,
  json_extract_string(e, '$.station_id') AS station_id,
  CAST(CAST(CAST(json_extract_string(e, '$.num_bikes_available') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS num_bikes_available,
  CAST(CAST(CAST(json_extract_string(e, '$.num_ebikes_available') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS num_ebikes_available,
  CAST(CAST(CAST(json_extract_string(e, '$.num_docks_available') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS num_docks_available,
  CASE json_extract_string(e, '$.is_renting') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE
       ELSE TRY_CAST(json_extract_string(e, '$.is_renting') AS DOUBLE) = 1 END AS is_renting,
  CASE json_extract_string(e, '$.is_returning') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE
       ELSE TRY_CAST(json_extract_string(e, '$.is_returning') AS DOUBLE) = 1 END AS is_returning,
  TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(json_extract_string(e, '$.last_reported') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS last_reported_at
FROM elements
