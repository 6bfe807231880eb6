-- Landing rows of the bike feeds per day: those that current availability needs, and the others.
WITH status AS (
  SELECT *, row_number() OVER () AS id FROM station_status_raw
), elements AS (
  SELECT id, system_url, loaded_at, json_extract_string(e, '$.station_id') AS station_id,
         CAST(CAST(json_extract_string(e, '$.last_reported') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS reported
  FROM (SELECT id, regexp_replace(feed_url, '/[^/]*$', '') AS system_url, loaded_at,
               unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS e FROM status)
), needed AS (
  SELECT DISTINCT id FROM (
    SELECT id, rank() OVER (PARTITION BY system_url, station_id ORDER BY loaded_at DESC, reported DESC NULLS FIRST) AS place
    FROM elements WHERE station_id IS NOT NULL) WHERE place = 1
), marked AS (
  SELECT 'station_status' AS feed, feed_url, logical_date, id IN (SELECT id FROM needed) AS live FROM status
  UNION ALL
  SELECT 'station_information', feed_url, logical_date, rank() OVER (PARTITION BY feed_url ORDER BY loaded_at DESC) = 1
  FROM station_information_raw
)
SELECT feed, feed_url, CAST(logical_date AS DATE) AS day, count(*) FILTER (live) AS n_live, count(*) FILTER (NOT live) AS n_archived
FROM marked GROUP BY ALL
