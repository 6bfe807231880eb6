-- Ten busiest stations per system and day.
WITH d AS (
  SELECT system_url, station_id, CAST(hour AS DATE) AS day, CAST(sum(departures) AS BIGINT) AS departures,
         CAST(sum(arrivals) AS BIGINT) AS arrivals
  FROM @net_bike_flow@ GROUP BY 1, 2, 3
), r AS (
  SELECT *, departures + arrivals AS turnover,
         row_number() OVER (PARTITION BY system_url, day ORDER BY departures + arrivals DESC, station_id) AS flow_rank
  FROM d
)
SELECT system_url, day, CAST(flow_rank AS INTEGER) AS flow_rank, station_id, departures, arrivals, turnover
FROM r WHERE flow_rank <= 10
