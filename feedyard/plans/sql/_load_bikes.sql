-- Per non-NULL status load: the sum of non-NULL bikes over its elements.
SELECT logical_date, loaded_at, feed_url, regexp_replace(feed_url, '/[^/]*$', '') AS system_url,
       CAST(coalesce((SELECT sum(CAST(CAST(CAST(json_extract_string(x, '$.num_bikes_available') AS DECIMAL(38, 9)) AS DECIMAL(38, 0)) AS BIGINT))
                      FROM (SELECT unnest(CAST(json_extract(raw_json, '$.data.stations') AS JSON[])) AS x)), 0) AS BIGINT) AS load_bikes
FROM station_status_raw WHERE raw_json IS NOT NULL
