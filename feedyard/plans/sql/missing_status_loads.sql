-- Fifteen-minute slots without a status load, per feed URL.
WITH b AS (SELECT feed_url, min(logical_date) AS lo, max(logical_date) AS hi FROM station_status_raw GROUP BY 1),
expected AS (
  SELECT feed_url, lo + to_microseconds(k * 900000000) AS missing_slot
  FROM b, range(0, (epoch_us(hi) - epoch_us(lo)) // 900000000 + 1) t(k)
)
SELECT feed_url, missing_slot FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM station_status_raw s WHERE s.feed_url = e.feed_url AND s.logical_date = e.missing_slot)
