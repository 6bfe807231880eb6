-- UTC days without an information load, per feed URL.
WITH d AS (SELECT feed_url, CAST(logical_date AS DATE) AS day FROM station_information_raw WHERE logical_date IS NOT NULL),
b AS (SELECT feed_url, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
expected AS (SELECT feed_url, CAST(lo + INTERVAL (k) DAY AS DATE) AS missing_day FROM b, range(0, hi - lo + 1) t(k))
SELECT feed_url, missing_day FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.feed_url = e.feed_url AND d.day = e.missing_day)
