-- Nearest weather location to each bike system's station centroid, by brute force.
WITH c AS (
  SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, avg(latitude) AS lat, avg(longitude) AS lon
  FROM @stg_station_information@ WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
), w AS (
  SELECT feed_url AS weather_url,
         TRY_CAST(regexp_extract(feed_url, '[?&]lat=([-+]?[0-9]*\.?[0-9]+)', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(feed_url, '[?&]lon=([-+]?[0-9]*\.?[0-9]+)', 1) AS DOUBLE) AS lon
  FROM (SELECT DISTINCT feed_url FROM weather_raw)
), pairs AS (
  SELECT c.system_url, w.weather_url,
         2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(w.lat - c.lat) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - c.lon) / 2), 2)))) AS distance_m
  FROM c, w WHERE w.lat IS NOT NULL AND w.lon IS NOT NULL
)
SELECT system_url, weather_url, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY system_url ORDER BY distance_m, weather_url) AS rn FROM pairs) WHERE rn = 1
