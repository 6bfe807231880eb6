-- Nearest weather location to each bike system.
SELECT * FROM @_system_weather_location@
