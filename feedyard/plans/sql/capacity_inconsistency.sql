-- Listed stations whose current status contradicts their capacity.
SELECT system_url, station_id, capacity, num_bikes_available, num_ebikes_available, num_docks_available,
       CASE WHEN num_bikes_available < 0 OR num_docks_available < 0 THEN 'negative'
            WHEN capacity IS NOT NULL AND num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
                 AND num_bikes_available + num_docks_available > capacity THEN 'over_capacity'
            WHEN num_ebikes_available > num_bikes_available THEN 'ebikes_exceed_bikes' END AS reason
FROM @mart_station_availability@
WHERE (num_bikes_available < 0 OR num_docks_available < 0)
   OR (capacity IS NOT NULL AND num_bikes_available + num_docks_available > capacity)
   OR num_ebikes_available > num_bikes_available
