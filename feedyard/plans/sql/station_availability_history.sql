-- Hourly availability per station with the attributes of the version valid at that hour.
SELECT h.system_url, h.station_id, h.hour, h.n_rows, h.avg_bikes, v.station_name, v.capacity
FROM @station_hourly_availability@ h
LEFT JOIN @station_information_scd2@ v
  ON v.system_url = h.system_url AND v.station_id = h.station_id
 AND v.valid_from <= h.hour AND (v.valid_to IS NULL OR h.hour < v.valid_to)
