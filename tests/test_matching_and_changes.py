"""Nearest-first moves against going through all pairs one by one, and mart changes against two full marts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from feedyard import jobs
from feedyard.functions.columns import EARTH_RADIUS_M, moment
from feedyard.operators.matching import nearest_first
from feedyard.plans import marts, staging, stations
from feedyard.plans.refresh import last_successful_baseline
from feedyard.sources.landing import Catalog
from golden import GOLDEN, write_tables
from pyspark.sql import functions as F


def distance(a, b):
    lat1, lon1, lat2, lon2 = (math.radians(x) for x in (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def one_by_one(places):
    amounts = {(g, i): n for g, i, _, _, n in places}
    pairs = sorted((round(distance(a[2:4], b[2:4]), 6), a[1], b[1], a[0])
                   for a in places for b in places if a[0] == b[0] and a[4] > 0 > b[4])
    moves = set()
    for _, giver, taker, group in pairs:
        moved = min(amounts[group, giver], -amounts[group, taker])
        if moved > 0:
            amounts[group, giver] -= moved
            amounts[group, taker] += moved
            moves.add((group, giver, taker, moved))
    return moves


def test_moves_equal_those_of_one_pair_at_a_time(spark):
    rng = random.Random(5)
    # On a grid many distances are equal, so ties decide; some groups lie far apart, at a pole or across 180 degrees.
    grid = [("grid", f"s{i}", 10 + rng.randrange(6) / 64, 0.0, rng.choice([-3, -1, 0, 2, 4])) for i in range(40)]
    spread = [("wide", f"s{i}", rng.uniform(-90, 90), rng.uniform(-180, 180), rng.randrange(-9, 10)) for i in range(30)]
    edge = [("edge", f"s{i}", 60.0, lon, n) for i, (lon, n) in enumerate([(179.999, 5), (-179.999, -2), (179.9, -2), (0.0, -9)])]
    places = grid + spread + edge + [("alone", "a", 0.0, 0.0, 4), ("taking", "a", 0.0, 0.0, -4)]
    df = spark.createDataFrame(places, "group string, id string, lat double, lon double, amount int")
    got = [tuple(r)[:4] for r in nearest_first(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == one_by_one(places)
    assert nearest_first(df.where("group = 'alone'")).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_plans_on_the_sample_tables(spark, test_data, size):
    if not (test_data / size).exists():
        pytest.skip(f"no {size}")
    base = str(test_data / size)
    listed = {(r.system_url, r.id): r for r in stations.first_listed(Catalog(base).information(spark)).selectExpr(
        "regexp_replace(feed_url, '/[^/]*$', '') AS system_url", "station_id AS id", "latitude", "longitude").collect()}
    places, seen = [], set()
    for r in jobs.rebalancing_candidates(spark, base).collect():
        at = listed.get((r.system_url, r.station_id))
        amount = r.num_bikes_available - r.capacity // 2
        if at and None not in (at.latitude, at.longitude) and (amount > 0) == (r.need == "full_soon") and (r.system_url, r.station_id) not in seen:
            seen.add((r.system_url, r.station_id))
            places.append((r.system_url, r.station_id, at.latitude, at.longitude, amount))
    assert {tuple(r)[:4] for r in jobs.rebalancing_plan(spark, base).collect()} == one_by_one(places)


def mart(spark, information, status):
    rows = marts.mart_station_availability(stations.first_listed(information), staging.stg_station_status(status))
    return {(r.system_url, r.station_id): tuple(r) for r in rows.collect()}


@pytest.mark.parametrize("size", ["sf0.1", "odd", None])
def test_changes_turn_the_old_mart_into_the_new(spark, tmp_path, test_data, size):
    if size is None:
        seen = [(1, feed, dt.datetime(2026, 5, 2), None, dt.datetime(2026, 5, 1, 12), "success") for feed in ("station_status", "station_information")]
        base = write_tables(spark, tmp_path / "t", GOLDEN, build_runs=seen)
    elif (test_data / size).exists():
        base = str(test_data / size)
    else:
        pytest.skip(f"no {size}")
    c = Catalog(base)
    last = dict(last_successful_baseline(c.build_runs(spark)).collect())
    until = lambda df, feed: df.where(F.col("loaded_at") <= moment(last[feed]))
    old = mart(spark, until(c.information(spark), "station_information"), until(c.status(spark), "station_status"))
    new = mart(spark, c.information(spark), c.status(spark))
    changes = jobs.availability_mart_changes(spark, base).collect()
    assert len(changes) == len({r[:2] for r in changes}) > 0
    for r in changes:
        key = (r.system_url, r.station_id)
        assert r.change == ("added" if key not in old else "removed" if key not in new else "changed")
        assert old.pop(key, None) != new.get(key)
        if r.change != "removed":
            old[key] = (*key, *r[3:])
    assert old == new
