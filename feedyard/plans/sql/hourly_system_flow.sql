-- Departures and arrivals per system and hour.
SELECT system_url, hour, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       count(*) AS n_stations
FROM @net_bike_flow@ GROUP BY 1, 2
