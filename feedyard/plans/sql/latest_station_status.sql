-- Newest status row per (system, station); NULL ranks above every value.
WITH s AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, *
  FROM @stg_station_status@ WHERE station_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY system_url, station_id
    ORDER BY loaded_at IS NULL DESC, loaded_at DESC, last_reported_at IS NULL DESC, last_reported_at DESC,
             feed_last_updated_at DESC NULLS LAST, num_bikes_available DESC NULLS LAST,
             num_ebikes_available DESC NULLS LAST, num_docks_available DESC NULLS LAST,
             is_renting DESC NULLS LAST, is_returning DESC NULLS LAST) AS rn
  FROM s
)
SELECT system_url, station_id, loaded_at, feed_last_updated_at, num_bikes_available, num_ebikes_available,
       num_docks_available, is_renting, is_returning, last_reported_at
FROM ranked WHERE rn = 1
