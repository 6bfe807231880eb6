-- The streamed availability table equals the batch mart over all rows.
SELECT * FROM @mart_station_availability@
