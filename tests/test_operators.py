"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard import jobs
from feedyard.functions.columns import EARTH_RADIUS_M, mean_sum, rounded_mean
from feedyard.operators.geo import nearest
from feedyard.operators.relational import asof_latest
from feedyard.plans import refresh
from feedyard.sources.landing import Catalog
from feedyard.sources.tables import published_version, read_published
from golden import GOLDEN, write_tables


def haversine(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_matches_brute_force(spark):
    rng = random.Random(7)
    points = []
    for g in range(4):
        centre = [(40.7, -74.0), (0.0, 179.999), (89.5, 10.0), (-33.9, 151.2)][g]
        n = [60, 25, 12, 3][g]
        for i in range(n):
            spread = 0.05 if g != 2 else 2.0
            points.append((f"g{g}", f"s{i:03d}", centre[0] + rng.uniform(-spread, spread),
                           ((centre[1] + rng.uniform(-spread, spread) + 180) % 360) - 180))
    points += [("g0", f"dup{i}", 40.7, -74.0) for i in range(8)]
    df = spark.createDataFrame(points, "g string, id string, lat double, lon double")
    got = {(r.g, r.id, r.neighbor_rank): (r.neighbor_id, r.distance_m)
           for r in nearest(df, df, ["g"], 3, exclude_self=True).collect()}
    want = {}
    for g, pid, lat, lon in points:
        others = sorted((haversine((lat, lon), (la, lo)), oid) for gg, oid, la, lo in points if gg == g and oid != pid)
        for rank, (d, oid) in enumerate(others[:3], start=1):
            want[(g, pid, rank)] = (oid, d)
    assert got.keys() == want.keys()
    for k, (oid, d) in want.items():
        assert got[k][0] == oid and math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-6), k


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    right = [(k, base + dt.timedelta(hours=rng.randint(0, 24 * 5)), rng.randint(0, 3), rng.randint(0, 99))
             for k in ("a", "b") for _ in range(40)]
    right.append((None, base, 9, 9))
    left = [(i, k, base + dt.timedelta(hours=rng.randint(-5, 24 * 6), minutes=rng.randint(0, 59)))
            for i, k in enumerate(["a", "b", "c", None] * 15)]
    left.append((999, "a", None))
    rdf = spark.createDataFrame(right, "k string, t timestamp_ntz, tie int, v int")
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp_ntz")
    out = asof_latest(ldf, rdf.withColumnRenamed("t", "rt"), ["k"], "t", "rt", [F.col("tie")], ["rt", "v"])
    plain = asof_latest(ldf, rdf.withColumnRenamed("t", "rt"), ["k"], "t", "rt", [F.col("tie")], ["rt", "v"],
                        bucket_seconds=None)
    got = {r.id: (r.rt, r.v) for r in out.collect()}
    assert got == {r.id: (r.rt, r.v) for r in plain.collect()}
    for i, k, t in left:
        cands = [(rt, tie, v) for kk, rt, tie, v in right if kk == k and k is not None and t is not None and rt <= t]
        best = max(cands, default=None)
        assert got[i] == ((best[0], best[2]) if best else (None, None)), (i, k, t)
    assert len(got) == len(left)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-100000, 100000)), min_size=1, max_size=30), st.integers(0, 2))
def test_rounded_mean_is_exact(spark, values, digits):
    scaled = [None if v is None else Decimal(v) / 100 for v in values]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in scaled], "x double")
    got = df.agg(mean_sum("x").alias("s"), F.count("x").alias("n")).select(rounded_mean("s", "n", digits)).first()[0]
    present = [Fraction(v) for v in scaled if v is not None]
    if not present:
        assert got is None
        return
    mean = sum(present) / len(present)
    magnitude = math.floor(abs(mean) * 10**digits + Fraction(1, 2))
    want = math.copysign(magnitude, mean) / 10**digits if magnitude else 0.0
    assert got == want, (values, digits, got, want)


def test_failed_checks_keep_previous_mart(spark, tmp_path):
    good = write_tables(spark, tmp_path / "good")
    target = str(tmp_path / "published")
    summary = {r.model: r for r in refresh.refresh_marts(spark, Catalog(good), target).collect()}
    assert all(r.published for r in summary.values())
    first_weather = published_version(spark, target, "mart_weather_daily")
    first_availability = published_version(spark, target, "mart_station_availability")

    bad_lines = GOLDEN + [("weather", "2026-05-02 02:00:05", '{"main":{"temp":1.0}}')]
    bad = write_tables(spark, tmp_path / "bad", bad_lines)
    summary = {r.model: r for r in refresh.refresh_marts(spark, Catalog(bad), target).collect()}
    assert not summary["mart_weather_daily"].published and summary["mart_weather_daily"].failed_checks == 2
    assert summary["mart_station_availability"].published
    assert published_version(spark, target, "mart_weather_daily") == first_weather
    assert published_version(spark, target, "mart_station_availability") != first_availability
    assert read_published(spark, target, "mart_weather_daily").count() == 2
    report = read_published(spark, target, "check_report")
    assert report.where("not passed").count() == 2


def test_registered_jobs_run_on_golden_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t")
    for name in ("net_bike_flow", "station_time_weighted_daily", "status_forward_fill_grid",
                 "station_information_scd2", "system_catalog", "field_null_rates"):
        assert getattr(jobs, name)(spark, folder).count() > 0, name
    nulls = {(r.feed, r.field): r for r in jobs.field_null_rates(spark, folder).collect()}
    assert len(nulls) == 28
    assert (nulls[("weather", "visibility")].n_total, nulls[("weather", "visibility")].n_missing) == (4, 3)
    assert nulls[("station_status", "station_id")].n_total == 8


def test_stuck_feed_loads_matches_brute_force(spark):
    from feedyard.plans.feeds import stuck_feed_loads
    from feedyard.sources.landing import LANDING_SCHEMA

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for url in ("https://a.test/gbfs/station_status.json", "https://b.test/gbfs/station_status.json"):
        for i in range(80):
            loaded = base + dt.timedelta(hours=rng.choice([i * 3, i * 3, i * 3 + 1]))
            payload = f'{{"last_updated":{1772323200 + rng.randint(0, 400000)},"data":{{"stations":[]}}}}'
            rows.append((loaded, loaded, url, payload))
        rows.append((base, base, url, None))
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    got = sorted((r.feed_url, r.loaded_at, r.feed_last_updated_at, r.prior_max_updated_at)
                 for r in stuck_feed_loads(df).collect())
    epoch = dt.datetime(1970, 1, 1)
    parsed = [(u, t, epoch + dt.timedelta(seconds=json.loads(p)["last_updated"])) for _, t, u, p in rows if p]
    want = []
    for u, t, lu in parsed:
        prior = [x for uu, tt, x in parsed if uu == u and tt < t]
        if prior and lu <= max(prior):
            want.append((u, t, lu, max(prior)))
    assert got == sorted(want)
