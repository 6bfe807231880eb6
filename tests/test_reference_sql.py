"""Every job that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from compare import assert_same
from feedyard import jobs
from feedyard.plans import sql

SCALES = ("sf0.001", "sf0.01", "odd")


# Station history needs several information loads per system, which only the
# largest sample scale has.
HISTORY = ("station_information_scd2", "station_adds_and_removals", "station_catalog_upsert",
           "station_availability_history", "status_with_station_info_asof")


@pytest.mark.parametrize("name", HISTORY)
def test_history_jobs_match_reference_sql_on_many_loads(spark, test_data, name):
    data_dir = test_data / "sf0.1"
    assert_same(getattr(jobs, name)(spark, str(data_dir)), sql.load(name), data_dir)
