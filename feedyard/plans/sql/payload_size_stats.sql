-- Daily payload volume per feed URL.
SELECT feed, feed_url, CAST(logical_date AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_json IS NULL) AS n_null,
       CAST(coalesce(sum(octet_length(encode(raw_json))), 0) AS BIGINT) AS total_bytes,
       CAST(max(octet_length(encode(raw_json))) AS BIGINT) AS max_bytes
FROM @_landing@ GROUP BY 1, 2, 3
