-- Three hottest and three coldest days per location.
WITH d AS (SELECT * FROM @weather_daily_by_city@ WHERE weather_date IS NOT NULL),
ranked AS (
  SELECT feed_url, 'hottest' AS kind, weather_date, max_temp_c AS value_c,
         row_number() OVER (PARTITION BY feed_url ORDER BY max_temp_c DESC, weather_date) AS extreme_rank
  FROM d WHERE max_temp_c IS NOT NULL
  UNION ALL
  SELECT feed_url, 'coldest', weather_date, min_temp_c,
         row_number() OVER (PARTITION BY feed_url ORDER BY min_temp_c, weather_date)
  FROM d WHERE min_temp_c IS NOT NULL
)
SELECT feed_url, kind, CAST(extreme_rank AS INTEGER) AS extreme_rank, weather_date, value_c FROM ranked WHERE extreme_rank <= 3
