-- Observations loaded more than once per location.
SELECT feed_url, observed_at, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT logical_date) AS n_logical_dates
FROM @stg_weather@ WHERE observed_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
