"""Publishing of tables, upkeep of the weather mart, and checks of very large response bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedyard.plans import marts, staging
from feedyard.plans.feeds import station_field_types
from feedyard.plans.incremental import refresh_weather_daily
from feedyard.sources import responses
from feedyard.sources.landing import BUILD_RUNS_SCHEMA
from feedyard.sources.tables import database, read_published, replace, save_version

WEATHER = "logical_date timestamp_ntz, loaded_at timestamp_ntz, feed_url string, raw_json string"


def test_a_new_version_replaces_the_old_one_which_stays_readable(spark, tmp_path):
    folder = str(tmp_path / "my tables' folder")
    home = database(spark, folder)
    assert read_published(spark, folder, "t") is None
    for size in (3, 5, 7):
        unseen = save_version(spark.range(1), folder, "t")
        assert replace(spark.range(size), folder, "t").count() == size == spark.table(f"{home}.t").count()
        assert spark.table(unseen).count() == 1
    assert spark.table(f"{home}.t_previous").count() == 5


def test_a_failed_build_changes_nothing(spark, tmp_path):
    folder = str(tmp_path)
    replace(spark.range(3), folder, "t")
    with pytest.raises(Exception, match="no such luck"):
        replace(spark.range(5).select(F.raise_error(F.lit("no such luck")).cast("long").alias("id")), folder, "t")
    assert read_published(spark, folder, "t").count() == 3


def weather(hour: int, loaded: dt.datetime | None, temp: float) -> tuple:
    at = dt.datetime(2026, 3, 2, hour)
    body = {"dt": int(at.replace(tzinfo=dt.timezone.utc).timestamp()), "name": "X", "main": {"temp": temp}}
    return at, loaded, "w?lat=1&lon=2", json.dumps(body)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_second_weather_refresh_equals_a_rebuild(spark, tmp_path, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [weather(h, dt.datetime(2026, 3, 2, h, 5), h) for h in range(6)]
        runs = spark.createDataFrame([], BUILD_RUNS_SCHEMA)
        refresh_weather_daily(spark, spark.createDataFrame(rows, WEATHER), runs, str(tmp_path))
        rows += [weather(6, dt.datetime(2026, 3, 2, 6, 5), 40.0), weather(7, None, -40.0)]
        table = spark.createDataFrame(rows, WEATHER)
        got = refresh_weather_daily(spark, table, runs, str(tmp_path)).collect()
        assert got == marts.mart_weather_daily(staging.stg_weather(table)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_each_weather_payload_is_parsed_once(spark):
    plan = staging.stg_weather(spark.createDataFrame([weather(1, None, 1.0)], WEATHER))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


# Made-up bodies that Spark's parser refuses for their keys, numbers and nesting, and broken ones like them.
GOOD = ['{"%s": 1}' % ("k" * 60000), '{"a": %s}' % ("9" * 1200), '{"a": %s1%s}' % ("[" * 1100, "]" * 1100), '{"a": [1, {"b": null}]}']
BROKEN = ['{"%s": 1, "a": 1, "a": 2}' % ("k" * 60000), '{"a": %s.}' % ("9" * 1200), '{"a": %s1%s}' % ("[" * 1100, "]" * 1099),
          '{"a": 1} {}', '{"a": NaN}', '{"a": ', "[1]", '{"\\u0061": 1, "a": 2}']


@pytest.mark.parametrize("padding", [0, 1 << 21])
def test_the_size_of_a_body_does_not_matter(spark, padding):
    bodies = [" " * padding + body + "\n" for body in GOOD + BROKEN]
    table = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = table.select("i", responses.is_single_json_object(F.col("body")).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True] * len(GOOD) + [False] * len(BROKEN)


def test_field_types_of_payloads_beyond_the_parser_limits(spark):
    element = '{"station_id": "a", "n": 1, "x": 1.0, "on": true, "o": {"y": 1}, "l": [1], "z": null}'
    small = '{"data": {"stations": [%s, %s, 5]}, "stations": [{"no": 1}]}' % (element, element)
    large = small[:-1] + ', "deep": %s%s}' % ("[" * 1100, "]" * 1100)
    rows = spark.createDataFrame([("f", small), ("g", large), ("g", None), ("g", "{}")], "feed string, raw_json string")
    got = {feed: set() for feed in "fg"}
    for feed, *rest in station_field_types(rows).collect():
        got[feed].add(tuple(rest))
    assert got["f"] == got["g"] == {("station_id", "string", 2), ("n", "integer", 2), ("x", "decimal", 2), ("on", "boolean", 2),
                                    ("o", "object", 2), ("l", "array", 2), ("z", "null", 2)}
