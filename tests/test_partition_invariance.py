"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from feedyard import jobs

JOBS = ("nearest_stations", "status_asof_weather", "stuck_feed_loads", "status_forward_fill_grid",
        "station_information_scd2", "net_bike_flow", "check_suite")


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_one_or_many_partitions(spark, test_data, name):
    folder = str(test_data / "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(str, getattr(jobs, name)(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
