-- Every status report with the name and capacity from the information load current at its load time.
WITH s AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_status@),
loads AS (SELECT DISTINCT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, loaded_at AS info_loaded_at
          FROM station_information_raw WHERE raw_json IS NOT NULL),
times AS (SELECT DISTINCT system_url, loaded_at FROM s),
matched AS (
  SELECT t.system_url, t.loaded_at, (SELECT max(l.info_loaded_at) FROM loads l
                                     WHERE l.system_url = t.system_url AND l.info_loaded_at <= t.loaded_at) AS info_loaded_at
  FROM times t
), winners AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, loaded_at, max(raw_json) AS raw_json
  FROM station_information_raw WHERE raw_json IS NOT NULL GROUP BY 1, 2
), elements AS (
  SELECT system_url, loaded_at, unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(raw_json, '$.data.stations') AS JSON[]), 1) AS pos
  FROM winners
), firsts AS (
  SELECT system_url, loaded_at, station_id, station_name, capacity FROM (
    SELECT system_url, loaded_at, json_extract_string(e, '$.station_id') AS station_id,
           json_extract_string(e, '$.name') AS station_name,
           CAST(CAST(CAST(json_extract_string(e, '$.capacity') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT) AS capacity,
           row_number() OVER (PARTITION BY system_url, loaded_at, json_extract_string(e, '$.station_id') ORDER BY pos) AS rn
    FROM elements) WHERE rn = 1 AND station_id IS NOT NULL
)
SELECT s.system_url, s.station_id, s.loaded_at, s.num_bikes_available, m.info_loaded_at, f.station_name, f.capacity
FROM s LEFT JOIN matched m ON m.system_url = s.system_url AND m.loaded_at = s.loaded_at
LEFT JOIN firsts f ON f.system_url = s.system_url AND f.loaded_at = m.info_loaded_at AND f.station_id = s.station_id
