"""Approximate sketches stay within their stated error; text keys fold case and space."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedyard import jobs
from feedyard.functions.text import name_key
from feedyard.plans import bikes, staging
from feedyard.sources.landing import Catalog


@pytest.fixture(scope="module")
def tables(test_data):
    return str(test_data / "sf0.01")


def _rank_ok(value, values, q, n):
    """True when ``value`` occurs at an ascending position within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_approx_distinct_within_five_percent(spark, tables):
    stg = staging.stg_station_status(Catalog(tables).status(spark))
    exact = {(r.system_url, r.day): r.n for r in bikes.reports(stg).groupBy(
        "system_url", F.to_date("logical_date").alias("day")).agg(F.countDistinct("station_id").alias("n")).collect()}
    for r in jobs.approx_distinct_stations(spark, tables).collect():
        assert abs(r.approx_stations - exact[(r.system_url, r.day)]) <= 0.05 * exact[(r.system_url, r.day)]


def test_approx_bike_quantiles_rank_error(spark, tables):
    stg = jobs.stg_station_status(spark, tables).withColumn("system_url", F.regexp_replace("feed_url", "/[^/]*$", ""))
    values = {}
    for r in stg.where("num_bikes_available is not null").select("system_url", "num_bikes_available").collect():
        values.setdefault(r.system_url, []).append(r.num_bikes_available)
    for r in jobs.approx_bike_quantiles(spark, tables).collect():
        vals = values[r.system_url]
        assert r.n_rows == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(v, vals, q, len(vals)), (r.system_url, q, v)


def test_load_latency_percentiles_rank_error(spark, tables):
    landing = jobs._landing(spark, tables).where("logical_date is not null and loaded_at is not null")
    rows = landing.select("feed", ((F.unix_micros(F.col("loaded_at").cast("timestamp"))
                                    - F.unix_micros(F.col("logical_date").cast("timestamp"))) / 1e6).alias("d")).collect()
    values = {}
    for r in rows:
        values.setdefault(r.feed, []).append(r.d)
    for r in jobs.load_latency_percentiles(spark, tables).collect():
        vals = values[r.feed]
        assert r.n_rows == len(vals) and math.isclose(r.max_s, max(vals))
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert any(math.isclose(v, x) for x in vals)
            assert _rank_ok(min(vals, key=lambda x: abs(x - v)), vals, q, len(vals)), (r.feed, q, v)


def test_name_key_folds_case_width_and_spacing(spark):
    # Station names made up for the test.
    names = ["  Main  St & 1st ", "MAIN ST & 1ST", "Ｍａｉｎ St & 1st", "Straße", "STRASSE", "Café", "Cafe", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == keys[2] == "main st & 1st"
    assert keys[3] == keys[4] == "strasse"
    assert keys[5] != keys[6]
    assert keys[7] is None


def test_quarantine_lists_each_rejected_response_once(spark, test_data):
    out = jobs.payload_parse_quarantine(spark, str(test_data / "odd")).collect()
    ids = [r.response_id for r in out]
    assert len(ids) == len(set(ids))
    assert all(r.reason in ("http_error", "empty", "malformed") for r in out)
