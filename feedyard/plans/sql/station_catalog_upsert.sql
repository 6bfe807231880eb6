-- Catalog after merging every information load in (loaded_at, raw_json) order.
WITH f AS (SELECT * FROM @_first_elements@)
SELECT system_url, station_id, arg_max_null(station_name, seq) AS station_name, arg_max_null(short_name, seq) AS short_name,
       arg_max_null(latitude, seq) AS latitude, arg_max_null(longitude, seq) AS longitude, arg_max_null(capacity, seq) AS capacity,
       arg_max_null(region_id, seq) AS region_id, min(loaded_at) AS first_seen_at, max(loaded_at) AS last_seen_at,
       bool_or(is_newest) AS is_active
FROM f GROUP BY 1, 2
