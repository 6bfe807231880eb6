"""Streaming and incremental jobs equal their batch models across restarts."""

from __future__ import annotations

import datetime as dt

from feedyard import jobs
from feedyard.plans import catalog_merge, incremental, marts, staging, stations
from feedyard.sources.landing import LANDING_SCHEMA, Catalog
from feedyard.streaming import pipelines
from golden import GOLDEN, landing_rows, write_tables


def _sorted(df):
    return sorted(map(str, df.collect()))


def _append_tables(spark, folder, lines):
    """Append landing rows as new files of directory tables (a later arrival)."""
    for name, rows in landing_rows(lines).items():
        if rows:
            spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(
                str(folder / f"{name}.parquet"))


# Later arrivals: a late weather load for an old day, a newer status load, and an
# older information load arriving late (which must change nothing).
LATE = [
    ("weather", "2026-05-02 03:00:05", '{"dt":1777670000,"main":{"temp":10.0,"temp_min":9.0,"temp_max":30.0,"humidity":10,"pressure":990}}'),
    ("status", "2026-05-02 00:45:05", '{"last_updated":1777682700,"data":{"stations":[{"station_id":"C","num_bikes_available":2,"is_renting":1,"last_reported":1777682600},{"station_id":"A","num_bikes_available":4,"is_renting":1,"last_reported":1777682650}]}}'),
    ("info", "2026-04-30 00:00:05", '{"last_updated":1777507200,"data":{"stations":[{"station_id":"Q","name":"Quince","capacity":5}]}}'),
]


def test_streams_match_batch_after_restart(spark, tmp_path):
    folder = tmp_path / "tables"
    _append_tables(spark, folder, GOLDEN)
    catalog = Catalog(str(folder))
    work = {name: str(tmp_path / name) for name in ("weather", "windows", "availability", "staging")}
    pipelines.streaming_weather_daily(spark, catalog, work["weather"])
    pipelines.streaming_system_windows(spark, catalog, work["windows"])
    pipelines.streaming_station_availability(spark, catalog, work["availability"])
    pipelines.incremental_status_staging(spark, catalog, work["staging"])
    _append_tables(spark, folder, LATE)
    for _ in range(2):
        weather = pipelines.streaming_weather_daily(spark, catalog, work["weather"])
        windows = pipelines.streaming_system_windows(spark, catalog, work["windows"])
        availability = pipelines.streaming_station_availability(spark, catalog, work["availability"])
        flat = pipelines.incremental_status_staging(spark, catalog, work["staging"])

    base = str(folder)
    assert _sorted(weather) == _sorted(jobs.mart_weather_daily(spark, base))
    assert _sorted(availability) == _sorted(jobs.mart_station_availability(spark, base))
    assert _sorted(flat) == _sorted(jobs.stg_station_status(spark, base))
    by_window = {(r.system_url, str(r.window_start)): (r.n_loads, r.n_elements, r.total_bikes) for r in windows.collect()}
    system = "https://bikes.test/gbfs/en"
    assert by_window == {
        (system, "2026-05-02 00:00:00"): (1, 3, 16),
        (system, "2026-05-02 00:15:00"): (1, 5, 25),
        (system, "2026-05-02 00:30:00"): (1, 0, 0),
        (system, "2026-05-02 00:45:00"): (1, 2, 6),
    }


def test_incremental_weather_daily_equals_full_rebuild(spark, tmp_path):
    runs = [(7, "weather", dt.datetime(2026, 5, 2, 0, 30), dt.datetime(2026, 5, 2, 0, 31),
             dt.datetime(2026, 5, 2, 0, 0, 5), "success"),
            (8, "weather", dt.datetime(2026, 5, 2, 2, 30), None, dt.datetime(2026, 5, 2, 1, 0, 5), "failed")]
    folder = write_tables(spark, tmp_path / "t", GOLDEN + LATE, build_runs=runs)
    c = Catalog(folder)
    work = str(tmp_path / "work")
    first = incremental.refresh_weather_daily(spark, c.weather(spark), c.build_runs(spark), work)
    again = incremental.refresh_weather_daily(spark, c.weather(spark), c.build_runs(spark), work)
    full = marts.mart_weather_daily(staging.stg_weather(c.weather(spark)))
    assert _sorted(first) == _sorted(full) == _sorted(again)


def test_catalog_merge_is_order_and_replay_independent(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", GOLDEN + LATE)
    info = Catalog(folder).information(spark)
    older = info.where("loaded_at < '2026-05-02'")
    newer = info.where("loaded_at >= '2026-05-02'")
    whole = catalog_merge.merge_batches(spark, str(tmp_path / "one"), [info])
    split = catalog_merge.merge_batches(spark, str(tmp_path / "two"), [newer, older, newer])
    expected = stations.station_catalog(info)
    assert _sorted(whole) == _sorted(split) == _sorted(expected.select(*whole.columns))
    active = {r.station_id: r.is_active for r in whole.collect()}
    assert active == {"A": True, "B": True, "C": True, "D": True, "72": True, "Z": False, "Q": False}
