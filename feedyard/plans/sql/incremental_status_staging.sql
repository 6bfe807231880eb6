-- The incrementally stored history equals the flattened status history.
SELECT * FROM @stg_station_status@
