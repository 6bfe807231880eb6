-- First element per station id of every ordered information load.
WITH e AS (
  SELECT system_url, seq, loaded_at, next_loaded_at, is_newest, unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(raw_json, '$.data.stations') AS JSON[]), 1) AS pos
  FROM @_ordered_loads@
), t AS (
  SELECT system_url, seq, loaded_at, next_loaded_at, is_newest, pos,
         json_extract_string(e, '$.station_id') AS station_id,
         json_extract_string(e, '$.name') AS station_name,
         json_extract_string(e, '$.short_name') AS short_name,
         CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
         CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
         CAST(CAST(CAST(json_extract_string(e, '$.capacity') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS capacity,
         json_extract_string(e, '$.region_id') AS region_id
  FROM e
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY system_url, seq, station_id ORDER BY pos) AS rn FROM t WHERE station_id IS NOT NULL)
WHERE rn = 1
