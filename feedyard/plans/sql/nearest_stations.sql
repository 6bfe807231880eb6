-- Three nearest other stations per station of the newest list, by brute force.
WITH s AS (
  SELECT system_url, station_id, latitude, longitude FROM (
    SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, latitude, longitude,
           row_number() OVER (PARTITION BY regexp_replace(feed_url, '/[^/]*$', ''), station_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM @stg_station_information@)
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
  WHERE rn = 1
), pairs AS (
  SELECT a.system_url, a.station_id, b.station_id AS neighbor_id,
         2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM s a JOIN s b ON a.system_url = b.system_url AND a.station_id <> b.station_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system_url, station_id ORDER BY distance_m, neighbor_id) AS neighbor_rank FROM pairs
)
SELECT system_url, station_id, CAST(neighbor_rank AS INTEGER) AS neighbor_rank, neighbor_id, distance_m
FROM ranked WHERE neighbor_rank <= 3
