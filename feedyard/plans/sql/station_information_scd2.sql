-- One version per maximal run of consecutive loads listing a station unchanged.
WITH f AS (SELECT * FROM @_first_elements@),
flagged AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR lag(seq) OVER w <> seq - 1
                   OR station_name IS DISTINCT FROM lag(station_name) OVER w
                   OR short_name IS DISTINCT FROM lag(short_name) OVER w
                   OR latitude IS DISTINCT FROM lag(latitude) OVER w
                   OR longitude IS DISTINCT FROM lag(longitude) OVER w
                   OR capacity IS DISTINCT FROM lag(capacity) OVER w
                   OR region_id IS DISTINCT FROM lag(region_id) OVER w THEN 1 ELSE 0 END AS new_version
  FROM f WINDOW w AS (PARTITION BY system_url, station_id ORDER BY seq)
), v AS (
  SELECT *, sum(new_version) OVER (PARTITION BY system_url, station_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged
)
SELECT system_url, station_id, arg_min_null(station_name, seq) AS station_name, arg_min_null(short_name, seq) AS short_name,
       arg_min_null(latitude, seq) AS latitude, arg_min_null(longitude, seq) AS longitude, arg_min_null(capacity, seq) AS capacity,
       arg_min_null(region_id, seq) AS region_id, arg_min_null(loaded_at, seq) AS valid_from, arg_max_null(next_loaded_at, seq) AS valid_to,
       arg_max_null(next_loaded_at, seq) IS NULL AS is_current
FROM v GROUP BY system_url, station_id, version
