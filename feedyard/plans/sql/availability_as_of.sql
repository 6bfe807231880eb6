-- The availability mart from only the rows loaded by the midpoint of the status history.
WITH t AS (
  SELECT make_timestamp(epoch_us(min(loaded_at)) + (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) // 2) AS cutoff
  FROM station_status_raw
), station_status_raw AS (SELECT s.* FROM station_status_raw s, t WHERE s.loaded_at <= t.cutoff),
station_information_raw AS (SELECT i.* FROM station_information_raw i, t WHERE i.loaded_at <= t.cutoff)
SELECT * FROM @mart_station_availability@
