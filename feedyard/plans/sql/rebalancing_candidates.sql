-- Renting stations nearly empty or nearly full.
SELECT system_url, station_id, station_name, capacity, num_bikes_available, num_docks_available, pct_bikes_available,
       CASE WHEN pct_bikes_available < 10 THEN 'empty_soon' ELSE 'full_soon' END AS need
FROM @mart_station_availability@
WHERE is_renting AND pct_bikes_available IS NOT NULL AND (pct_bikes_available < 10 OR pct_bikes_available > 90)
