-- Hourly slots without a weather load, per location.
WITH b AS (SELECT feed_url, min(logical_date) AS lo, max(logical_date) AS hi FROM weather_raw
           WHERE logical_date IS NOT NULL GROUP BY 1),
expected AS (
  SELECT feed_url, lo + to_microseconds(k * 3600000000) AS missing_slot
  FROM b, range(0, (epoch_us(hi) - epoch_us(lo)) // 3600000000 + 1) t(k)
)
SELECT feed_url, missing_slot FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM weather_raw s WHERE s.feed_url = e.feed_url AND s.logical_date = e.missing_slot)
