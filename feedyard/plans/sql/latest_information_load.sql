-- The newest information load of every feed URL with its station count.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY feed_url
      ORDER BY loaded_at DESC NULLS LAST, (raw_json IS NOT NULL) DESC, raw_json DESC, logical_date DESC NULLS LAST) AS rn
  FROM station_information_raw
)
SELECT feed_url, logical_date, loaded_at,
       TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(json_extract_string(raw_json, '$.last_updated') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS feed_last_updated_at,
       CAST(coalesce(json_array_length(json_extract(raw_json, '$.data.stations')), 0) AS BIGINT) AS n_stations
FROM ranked WHERE rn = 1
