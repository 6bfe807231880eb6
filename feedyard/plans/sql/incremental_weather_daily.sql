-- The incrementally kept summary equals the batch daily summary over all rows.
SELECT * FROM @mart_weather_daily@
