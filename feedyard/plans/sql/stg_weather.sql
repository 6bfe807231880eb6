-- One typed observation row per weather load.
SELECT
  logical_date,
  loaded_at,
  feed_url,
  TIMESTAMP '1970-01-01' + to_seconds(CAST(CAST(CAST(json_extract_string(raw_json, '$.dt') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT)) AS observed_at,
  json_extract_string(raw_json, '$.name') AS city_name,
  json_extract_string(raw_json, '$.weather[0].main') AS weather_main,
  json_extract_string(raw_json, '$.weather[0].description') AS weather_description,
  CAST(json_extract_string(raw_json, '$.main.temp') AS DOUBLE) AS temp_c,
  CAST(json_extract_string(raw_json, '$.main.feels_like') AS DOUBLE) AS feels_like_c,
  CAST(json_extract_string(raw_json, '$.main.temp_min') AS DOUBLE) AS temp_min_c,
  CAST(json_extract_string(raw_json, '$.main.temp_max') AS DOUBLE) AS temp_max_c,
  CAST(CAST(CAST(json_extract_string(raw_json, '$.main.humidity') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS humidity_pct,
  CAST(CAST(CAST(json_extract_string(raw_json, '$.main.pressure') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS pressure_hpa,
  CAST(json_extract_string(raw_json, '$.wind.speed') AS DOUBLE) AS wind_speed_ms,
  CAST(CAST(CAST(json_extract_string(raw_json, '$.wind.deg') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS wind_deg,
  CAST(CAST(CAST(json_extract_string(raw_json, '$.clouds.all') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS cloudiness_pct,
  CAST(CAST(CAST(json_extract_string(raw_json, '$.visibility') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS visibility_m
FROM weather_raw
