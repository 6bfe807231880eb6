"""Results do not depend on the session time zone, even across a daylight-saving gap."""

from __future__ import annotations

import pytest

from feedyard import jobs

JOBS = (
    "stg_station_status", "net_bike_flow", "station_time_weighted_daily", "missing_status_loads",
    "late_loads", "stale_station_reports", "station_hourly_availability", "stuck_feed_loads",
    "status_forward_fill_grid", "mart_weather_daily", "availability_as_of", "incremental_weather_daily",
)


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_new_york_and_utc(spark, test_data, name):
    folder = str(test_data / "sf0.1")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(str, getattr(jobs, name)(spark, folder).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(map(str, getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == local
