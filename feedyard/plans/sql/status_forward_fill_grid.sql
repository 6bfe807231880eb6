-- State of every station at every fifteen-minute slot of its system.
WITH b AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, min(logical_date) AS lo, max(logical_date) AS hi
  FROM station_status_raw GROUP BY 1
), slots AS (
  SELECT system_url, lo + to_microseconds(k * 900000000) AS slot
  FROM b, range(0, (epoch_us(hi) - epoch_us(lo)) // 900000000 + 1) t(k)
), r AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, * FROM @stg_station_status@ WHERE station_id IS NOT NULL
), stations AS (SELECT DISTINCT system_url, station_id FROM r),
m AS (
  SELECT s.system_url, s.slot, st.station_id, r.num_bikes_available, r.num_docks_available, r.is_renting,
         r.loaded_at AS source_loaded_at, r.last_reported_at,
         row_number() OVER (PARTITION BY s.system_url, s.slot, st.station_id
           ORDER BY r.loaded_at DESC, r.last_reported_at IS NULL DESC, r.last_reported_at DESC,
                    r.num_bikes_available DESC NULLS LAST, r.num_docks_available DESC NULLS LAST,
                    r.is_renting DESC NULLS LAST) AS rn
  FROM slots s JOIN stations st ON st.system_url = s.system_url
  JOIN r ON r.system_url = s.system_url AND r.station_id = st.station_id
        AND r.loaded_at < s.slot + INTERVAL 900 SECOND
)
SELECT system_url, slot, station_id, num_bikes_available, num_docks_available, is_renting, source_loaded_at,
       CASE WHEN last_reported_at IS NOT NULL
            THEN (epoch_us(slot) + 900000000 - epoch_us(last_reported_at)) / 1e6 END AS age_s
FROM m WHERE rn = 1
