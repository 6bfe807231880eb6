-- Time each station stood empty per day, and the departures its usual rate at those hours would have brought.
WITH steps AS (
  SELECT system_url, station_id, CAST(loaded_at AS DATE) AS day, hour(loaded_at) AS h,
         lag(num_bikes_available) OVER w AS before, num_bikes_available AS after,
         epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w) AS us
  FROM @_kept_reports@ WINDOW w AS (PARTITION BY system_url, station_id ORDER BY loaded_at)
), rates AS (
  SELECT system_url, station_id, h, sum(greatest(before - after, 0)) / sum(us) AS rate
  FROM steps WHERE before > 0 GROUP BY ALL
)
SELECT system_url, station_id, day,
       coalesce(sum(us) FILTER (WHERE before <= 0), 0) / 1e6 AS empty_s,
       coalesce(sum(us * rate) FILTER (WHERE before <= 0), 0) AS lost_departures,
       coalesce(sum(us) FILTER (WHERE before <= 0 AND rate IS NULL), 0) / 1e6 AS unrated_s
FROM steps LEFT JOIN rates USING (system_url, station_id, h) WHERE before IS NOT NULL GROUP BY ALL
