"""The landing archive across increments and failures, and service gaps of neighbouring stations."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from feedyard.operators.geo import within
from feedyard.plans import bikes, marts, staging
from feedyard.plans.service_gaps import offer_runs, service_gaps_daily
from feedyard.sources.landing import LANDING_SCHEMA, STATION_INFORMATION, STATION_STATUS, Catalog
from feedyard.streaming import archive

START = datetime(2026, 3, 2, 23, 0)
URL = "https://bikes.example/a"


def load(minutes: int, feed: str, stations: list[dict] | None) -> tuple:
    at = START + timedelta(minutes=minutes)
    return at, at, f"{URL}/{feed}.json", None if stations is None else json.dumps({"last_updated": 1, "data": {"stations": stations}})


def status(station: str, bikes: int, docks: int = 1, reported: int | None = 5) -> dict:
    return {"station_id": station, "num_bikes_available": bikes, "num_docks_available": docks, "is_renting": 1,
            "is_returning": 1, "last_reported": reported}


def availability(information, loads) -> Counter:
    mart = marts.mart_station_availability(staging.stg_station_information(information), staging.stg_station_status(loads))
    return Counter(map(str, mart.collect()))


def test_archive_keeps_every_row_once_and_the_mart_whole(spark, tmp_path, monkeypatch):
    listed = [{"station_id": s, "name": s, "capacity": 9} for s in "abc"]
    batches = [
        ([load(0, "station_status", [status("a", 1), status("b", 2)]), load(15, "station_status", [status("a", 3)]),
          load(15, "station_status", [status("a", 3)]), load(15, "station_status", [status("a", 4, reported=None)]),
          load(20, "station_status", None), load(20, "station_status", [])],
         [load(0, "station_information", listed[:1]), load(5, "station_information", listed)]),
        ([load(30, "station_status", [status("b", 7), status("c", 0)]), load(10, "station_status", [status("a", 8)])],
         [load(5, "station_information", listed), load(1, "station_information", None)]),
    ]
    base, work, live_after = str(tmp_path / "base"), str(tmp_path / "work"), [2, 2]
    catalog = Catalog(base)
    for number, both in enumerate(batches):
        for name, rows in zip(("station_status_raw", "station_information_raw"), both):
            spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
        if number:
            # The increment stops after its rows are written and before it is recorded.
            before = Counter(map(str, archive.split_landing(spark, work, STATION_STATUS).collect()))
            with monkeypatch.context() as patch:
                def stop(*args):
                    write(*args)
                    raise RuntimeError("lost")
                write = archive.write_partitions
                patch.setattr(archive, "write_partitions", stop)
                with pytest.raises(Exception, match="lost"):
                    archive.archive_landing(spark, catalog, work)
            assert Counter(map(str, archive.split_landing(spark, work, STATION_STATUS).collect())) == before
        counts = Counter(map(str, archive.archive_landing(spark, catalog, work).collect()))
        assert Counter(map(str, archive.archive_landing(spark, catalog, work).collect())) == counts
        for feed in (STATION_STATUS, STATION_INFORMATION):
            kept = archive.split_landing(spark, work, feed).drop("archived")
            assert Counter(map(str, kept.collect())) == Counter(map(str, catalog.landing(spark, feed).collect()))
        live = archive.live_rows(spark, work, STATION_STATUS)
        assert live.count() == live_after[number]
        assert availability(archive.live_rows(spark, work, STATION_INFORMATION), live) == availability(
            catalog.information(spark), catalog.status(spark))


def test_within_finds_every_pair_near_poles_and_antimeridian(spark):
    draw = random.Random(3)
    centres = [(89.999, 10.0), (-90.0, 0.0), (12.0, 179.9995), (40.7, -74.0)]
    points = [("g", str(i), lat + draw.uniform(-0.008, 0.008), lon + draw.uniform(-0.008, 0.008))
              for i, (lat, lon) in enumerate(centres * 40)]
    points = [(g, i, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for g, i, lat, lon in points]

    def metres(a, b):
        (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
        return 2 * 6371008.8 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    expected = {(a[1], b[1]) for a in points for b in points if a[1] != b[1] and metres(a, b) <= 500}
    found = within(spark.createDataFrame(points, "system string, id string, lat double, lon double"), ["system"], 500)
    pairs = [(r["id"], r["neighbor_id"]) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected
    assert {int(a) % 4 for a, _ in pairs} == {0, 1, 2, 3}


def test_neighbours_fill_gaps_only_while_they_report(spark):
    loads = [
        load(0, "station_status", [status("a", 0), status("far", 9)]),
        load(20, "station_status", [status("b", 2, docks=0)]),
        load(40, "station_status", [status("b", 0)]),
        load(90, "station_status", [status("a", 5), status("a", 0)]),
        load(120, "station_status", [status("a", 0), status("b", 9), status("far", 9)]),
    ]
    located = [(URL, "a", 40.0, -74.0), (URL, "b", 40.001, -74.0), (URL, "far", 41.0, -74.0), (URL, "silent", 40.0, -74.0)]
    found = service_gaps_daily(
        staging.stg_station_status(spark.createDataFrame(loads, LANDING_SCHEMA)),
        spark.createDataFrame(located, "system_url string, id string, lat double, lon double"))
    got = {(r["station_id"], r["day"].day): tuple(r)[3:] for r in found.collect()}
    # a: empty from 23:00, b helps from 23:20 to 23:40, a has bikes again from 00:30 to 01:00.
    assert got[("a", 2)] == (2, 3600.0, 2400.0, 0.0)
    assert got[("a", 3)] == (2, 3600.0, 1800.0, 0.0)
    # b: its own riders find a dock at a while b is full.
    assert got[("b", 2)] == (2, 2400.0, 1200.0, 0.0)
    assert got[("far", 3)] == (0, 3600.0, 0.0, 0.0)
    assert len(got) == 6


def test_no_rows_give_no_gaps_and_an_empty_archive(spark, tmp_path):
    empty = spark.createDataFrame([], LANDING_SCHEMA)
    located = spark.createDataFrame([], "system_url string, id string, lat double, lon double")
    assert service_gaps_daily(staging.stg_station_status(empty), located).isEmpty()
    for name in ("station_status_raw", "station_information_raw"):
        empty.write.parquet(f"{tmp_path}/base/{name}.parquet")
    assert archive.archive_landing(spark, Catalog(f"{tmp_path}/base"), f"{tmp_path}/work").isEmpty()


def test_archive_leaves_payloads_where_they_are(spark, tmp_path, capsys):
    rows = [load(i, "station_status", [status("a", i)] + [status(f"s{i}-{k}", k) for k in range(500)]) for i in range(5)]
    path, limit = str(tmp_path / "rows"), "spark.sql.autoBroadcastJoinThreshold"
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(path)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10000")
    try:
        for mark in (archive.mark_status, archive.mark_information):
            mark(spark.read.parquet(path)).explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(limit, before)


def history(spark):
    rows = [load(i, "station_status", [status(f"s{k}", i % 2) for k in range(40)]) for i in range(5)]
    return staging.stg_station_status(spark.createDataFrame(rows, LANDING_SCHEMA))


def partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_offers_are_not_merged_into_few_tasks(spark):
    assert offer_runs(history(spark)).rdd.getNumPartitions() == partitions(spark)


def test_frozen_runs_are_not_merged_into_few_tasks(spark):
    assert bikes.frozen_stations(history(spark)).rdd.getNumPartitions() == partitions(spark)


def test_outages_are_not_merged_into_few_tasks(spark):
    assert bikes.station_outage_intervals(history(spark)).rdd.getNumPartitions() == partitions(spark)
