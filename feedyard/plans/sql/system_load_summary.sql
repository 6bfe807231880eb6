-- Status loads per feed URL and day: repeats, empty or NULL payloads, elements.
WITH r AS (
  SELECT feed_url, logical_date, raw_json,
         json_array_length(json_extract(raw_json, '$.data.stations')) AS n
  FROM station_status_raw
)
SELECT feed_url, CAST(logical_date AS DATE) AS load_date, count(*) AS n_rows, count(DISTINCT logical_date) AS n_slots,
       count(*) - count(DISTINCT logical_date) AS n_repeat_rows,
       count(*) FILTER (WHERE raw_json IS NULL) AS n_null_payloads,
       count(*) FILTER (WHERE raw_json IS NOT NULL AND coalesce(n, 0) = 0) AS n_empty_loads,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_elements
FROM r GROUP BY 1, 2
