-- One row per station of the newest information load of each feed URL.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY feed_url
      ORDER BY loaded_at DESC NULLS LAST, (raw_json IS NOT NULL) DESC, raw_json DESC, logical_date DESC NULLS LAST) AS rn
  FROM station_information_raw
), newest AS (
  SELECT loaded_at, feed_url,
         json_extract_string(raw_json, '$.last_updated') AS last_updated,
         unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS e
  FROM ranked WHERE rn = 1
)
SELECT
  TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(last_updated AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS feed_last_updated_at,
  loaded_at,
  feed_url,
  json_extract_string(e, '$.station_id') AS station_id,
  json_extract_string(e, '$.name') AS station_name,
  json_extract_string(e, '$.short_name') AS short_name,
  CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
  CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
  CAST(CAST(CAST(json_extract_string(e, '$.capacity') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS capacity,
  json_extract_string(e, '$.region_id') AS region_id
FROM newest
