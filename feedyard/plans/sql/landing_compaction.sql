-- Distinct landing rows per table with their number of copies.
SELECT feed, logical_date, loaded_at, feed_url, raw_json, count(*) AS n_copies FROM @_landing@ GROUP BY ALL
