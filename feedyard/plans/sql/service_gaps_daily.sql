-- Time per station and day without a bike or a dock there or within 500 metres, by comparing every moment of change.
WITH s AS (
  SELECT system_url, station_id, latitude, longitude FROM (
    SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, latitude, longitude,
           row_number() OVER (PARTITION BY regexp_replace(feed_url, '/[^/]*$', ''), station_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM @stg_station_information@)
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
  WHERE rn = 1
), near AS (
  SELECT a.system_url, a.station_id, b.station_id AS member
  FROM s a JOIN s b ON a.system_url = b.system_url
  WHERE a.station_id = b.station_id
     OR 2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 500
), points AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, station_id, loaded_at,
         coalesce(bool_or(num_bikes_available > 0 AND is_renting), FALSE) AS bike,
         coalesce(bool_or(num_docks_available > 0 AND is_returning), FALSE) AS dock
  FROM @stg_station_status@ WHERE station_id IS NOT NULL AND loaded_at IS NOT NULL GROUP BY ALL
), held AS (
  SELECT * FROM (SELECT *, lead(loaded_at) OVER (PARTITION BY system_url, station_id ORDER BY loaded_at) AS until FROM points)
  WHERE until IS NOT NULL
), spans AS (
  SELECT system_url, station_id, min(loaded_at) AS t0, max(until) AS t1 FROM held GROUP BY ALL
), cuts AS (
  SELECT n.system_url, n.station_id, p.loaded_at AS t
  FROM near n JOIN points p ON p.system_url = n.system_url AND p.station_id = n.member
  UNION
  SELECT system_url, station_id, unnest(generate_series(date_trunc('day', t0), t1, INTERVAL 1 DAY)) FROM spans
), segments AS (
  SELECT c.system_url, c.station_id, t, lead(t) OVER (PARTITION BY c.system_url, c.station_id ORDER BY t) AS u
  FROM cuts c JOIN spans s ON s.system_url = c.system_url AND s.station_id = c.station_id AND t BETWEEN t0 AND t1
), offers AS (
  SELECT g.system_url, g.station_id, t, u, coalesce(bool_or(bike), FALSE) AS bike, coalesce(bool_or(dock), FALSE) AS dock
  FROM segments g JOIN near n ON n.system_url = g.system_url AND n.station_id = g.station_id
  LEFT JOIN held h ON h.system_url = n.system_url AND h.station_id = n.member AND h.loaded_at <= t AND h.until > t
  WHERE u IS NOT NULL GROUP BY ALL
)
SELECT system_url, station_id, CAST(t AS DATE) AS day,
       (SELECT count(*) - 1 FROM near n WHERE n.system_url = o.system_url AND n.station_id = o.station_id) AS n_neighbors,
       sum(epoch_us(u) - epoch_us(t)) / 1e6 AS covered_s,
       sum(CASE WHEN bike THEN 0 ELSE epoch_us(u) - epoch_us(t) END) / 1e6 AS no_bike_s,
       sum(CASE WHEN dock THEN 0 ELSE epoch_us(u) - epoch_us(t) END) / 1e6 AS no_dock_s
FROM offers o GROUP BY system_url, station_id, CAST(t AS DATE)
