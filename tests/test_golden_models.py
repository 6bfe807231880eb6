"""Staging models, marts and checks on the hand-written golden loads."""

from __future__ import annotations

import datetime as dt

import pytest

from feedyard import jobs
from golden import GOLDEN, SYSTEM, write_tables


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("golden"))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_staging_row_counts(spark, golden_dir):
    assert jobs.stg_weather(spark, golden_dir).count() == 4
    assert jobs.stg_station_status(spark, golden_dir).count() == 8
    assert jobs.stg_station_information(spark, golden_dir).count() == 5


def test_weather_typing(spark, golden_dir):
    rows = sorted(jobs.stg_weather(spark, golden_dir).collect(), key=lambda r: r.loaded_at)
    first, _, third, _ = rows
    assert first.observed_at == dt.datetime(2026, 5, 1, 22, 0, 0)
    assert (first.weather_main, first.weather_description) == ("Rain", "light rain")
    assert first.city_name == "Metro" and first.visibility_m == 9000
    assert third.weather_main is None
    assert third.pressure_hpa == 1012
    assert third.humidity_pct is None


def test_mart_weather_daily(spark, golden_dir):
    rows = by(jobs.mart_weather_daily(spark, golden_dir).collect(), "weather_date")
    may1, may2 = rows[dt.date(2026, 5, 1)], rows[dt.date(2026, 5, 2)]
    assert tuple(may1)[1:] == (3, 20.3, 18.5, 22.0, 51, 3.3, 1011, dt.datetime(2026, 5, 2, 0, 0, 5))
    assert tuple(may2)[1:] == (1, -0.3, -1.0, 0.5, 81, 5.0, 1000, dt.datetime(2026, 5, 2, 1, 0, 5))


def test_mart_station_availability(spark, golden_dir):
    rows = by(jobs.mart_station_availability(spark, golden_dir).collect(), "station_id")
    assert set(rows) == {"72", "A", "B", "C", "D"}
    assert all(r.system_url == SYSTEM for r in rows.values())
    elm, alder, birch, cedar, dogwood = (rows[k] for k in ("72", "A", "B", "C", "D"))
    assert (elm.station_name, elm.capacity, elm.num_bikes_available, elm.is_renting) == ("Elm", None, 6, False)
    assert elm.last_reported_at is None and elm.pct_bikes_available is None
    assert (alder.num_bikes_available, alder.is_renting, alder.pct_bikes_available) == (1, True, 6.3)
    assert alder.last_reported_at == dt.datetime(2026, 5, 2, 0, 14, 0)
    assert (birch.num_bikes_available, birch.is_renting, birch.pct_bikes_available) == (3, False, None)
    assert (cedar.num_bikes_available, cedar.is_renting, cedar.pct_bikes_available) == (None, None, None)
    assert (dogwood.num_bikes_available, dogwood.pct_bikes_available) == (5, 125.0)
    assert dogwood.last_reported_at == dt.datetime(2026, 5, 1, 23, 58, 20)


def test_all_checks_pass_on_golden(spark, golden_dir):
    report = jobs.check_suite(spark, golden_dir).collect()
    assert len(report) == 10
    assert all(r.passed and r.failures == 0 for r in report), report


def _failures(spark, folder):
    return {(r.model, r.column_name, r.check_name): r.failures
            for r in jobs.check_suite(spark, folder).collect() if r.failures}


NEWEST_INFO = GOLDEN[5][2]


@pytest.mark.parametrize(
    "change, expected",
    [
        ([("weather", "2026-05-02 02:00:05", '{"main":{"temp":1.0}}')],
         {("stg_weather", "observed_at", "not_null"): 1, ("mart_weather_daily", "weather_date", "not_null"): 1}),
        ([("weather", None, '{"dt":1777683600}')], {("stg_weather", "loaded_at", "not_null"): 1}),
        ([("info", "2026-05-03 00:00:05", NEWEST_INFO.replace('{"station_id":"B"', '{"station_id":"A","name":"Again"},{"station_id":"B"'))],
         {("stg_station_information", "station_id", "unique"): 1,
          ("mart_station_availability", "station_id", "unique"): 1}),
        ([("info", "2026-05-03 00:00:05", NEWEST_INFO.replace('{"station_id":"B"', '{"name":"X1"},{"name":"X2"},{"station_id":"B"'))],
         {("stg_station_information", "station_id", "not_null"): 2,
          ("mart_station_availability", "station_id", "not_null"): 2}),
        ([("info", "2026-05-03 00:00:05", NEWEST_INFO.replace('"name":"Cedar",', ''))],
         {("stg_station_information", "station_name", "not_null"): 1}),
        ([("status", "2026-05-02 00:45:05", '{"last_updated":1777682700,"data":{"stations":[{"num_bikes_available":4}]}}')],
         {("stg_station_status", "station_id", "not_null"): 1}),
        ([("info", "2026-05-03 00:00:05", '{"last_updated":1777766400,"data":{"stations":[]}}')], {}),
    ],
)
def test_each_check_fails_on_its_bad_input(spark, tmp_path, change, expected):
    folder = write_tables(spark, tmp_path / "bad", GOLDEN + change)
    assert _failures(spark, folder) == expected


def test_newer_empty_information_load_empties_the_mart(spark, tmp_path):
    change = [("info", "2026-05-03 00:00:05", '{"last_updated":1777766400,"data":{"stations":[]}}')]
    folder = write_tables(spark, tmp_path / "empty", GOLDEN + change)
    assert jobs.mart_station_availability(spark, folder).count() == 0


def test_unlisted_and_latest_status(spark, golden_dir):
    latest = by(jobs.latest_station_status(spark, golden_dir).collect(), "station_id")
    assert set(latest) == {"A", "B", "D", "Z", "72"}
    unlisted = jobs.unlisted_status_stations(spark, golden_dir).collect()
    assert [r.station_id for r in unlisted] == ["Z"]


def test_results_do_not_depend_on_session_time_zone(spark, golden_dir):
    before = sorted(map(tuple, jobs.mart_weather_daily(spark, golden_dir).collect()))
    status_before = sorted(map(str, jobs.stg_station_status(spark, golden_dir).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(map(tuple, jobs.mart_weather_daily(spark, golden_dir).collect()))
        status_after = sorted(map(str, jobs.stg_station_status(spark, golden_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after and status_before == status_after


def test_results_do_not_depend_on_partition_count(spark, golden_dir):
    base = sorted(map(str, jobs.mart_station_availability(spark, golden_dir).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(str, jobs.mart_station_availability(spark, golden_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(map(str, jobs.mart_station_availability(spark, golden_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == one == many
