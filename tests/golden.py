"""A small hand-written landing data set that pins the model semantics.

All payloads, names and URLs here are made up for the tests. Each line is one
load: feed, ``loaded_at`` and payload; ``logical_date`` is ``loaded_at`` cut to
the minute.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

from feedyard.sources.landing import BUILD_RUNS_SCHEMA, LANDING_SCHEMA, RESPONSES_SCHEMA

WEATHER_URL = "https://weather.test/data/2.5/weather?lat=40.7&lon=-74.0&units=metric"
STATUS_URL = "https://bikes.test/gbfs/en/station_status.json"
INFO_URL = "https://bikes.test/gbfs/en/station_information.json"
SYSTEM = "https://bikes.test/gbfs/en"

GOLDEN = [
    ("weather", "2026-05-01 22:00:05", '{"dt":1777672800,"name":"Metro","weather":[{"main":"Rain","description":"light rain"},{"main":"Mist"}],"main":{"temp":20.0,"feels_like":19.5,"temp_min":18.5,"temp_max":21.0,"humidity":50,"pressure":1010},"wind":{"speed":3.0,"deg":90},"clouds":{"all":75},"visibility":9000}'),
    ("weather", "2026-05-01 23:00:05", '{"dt":1777672800,"main":{"temp":20.0,"temp_min":18.5,"temp_max":21.0,"humidity":51,"pressure":1010},"wind":{"speed":3.5}}'),
    ("weather", "2026-05-02 00:00:05", '{"dt":1777679999,"weather":[],"main":{"temp":20.75,"temp_min":19.0,"temp_max":22.0,"pressure":1011.5}}'),
    ("weather", "2026-05-02 01:00:05", '{"dt":1777683600,"main":{"temp":-0.25,"temp_min":-1.0,"temp_max":0.5,"humidity":81,"pressure":1000},"wind":{"speed":5.0}}'),
    ("info", "2026-05-01 00:00:05", '{"last_updated":1777593600,"data":{"stations":[{"station_id":"A","name":"Old name","capacity":99},{"station_id":"Z","name":"Retired","capacity":8}]}}'),
    ("info", "2026-05-02 00:00:05", '{"last_updated":1777680000,"data":{"stations":[{"station_id":"A","name":"Alder","short_name":"a1","lat":40.7,"lon":-74.0,"capacity":16,"region_id":71},{"station_id":"B","name":"Birch","capacity":0},{"station_id":"C","name":"Cedar","capacity":10},{"station_id":"D","name":"Dogwood","capacity":4},{"station_id":72,"name":"Elm"}]}}'),
    ("status", "2026-05-02 00:00:05", '{"last_updated":1777680000,"data":{"stations":[{"station_id":"A","num_bikes_available":9,"is_renting":1,"last_reported":1777689999},{"station_id":"D","num_bikes_available":5,"is_renting":1,"last_reported":1777679900},{"station_id":"Z","num_bikes_available":2,"is_renting":1,"last_reported":1777679900}]}}'),
    ("status", "2026-05-02 00:15:05", '{"last_updated":1777680900,"data":{"stations":[{"station_id":"A","num_bikes_available":7,"is_renting":1,"last_reported":1777680700},{"station_id":"A","num_bikes_available":1,"num_ebikes_available":1,"num_docks_available":15,"is_renting":1,"is_returning":1,"last_reported":1777680840},{"station_id":"B","num_bikes_available":3,"is_renting":0,"last_reported":1777680840},{"station_id":"72","num_bikes_available":8,"is_renting":1,"last_reported":1777680840},{"station_id":"72","num_bikes_available":6,"is_renting":2,"last_reported":null}]}}'),
    ("status", "2026-05-02 00:30:05", '{"last_updated":1777681800,"data":{"stations":[]}}'),
]

FEED_URLS = {"weather": WEATHER_URL, "status": STATUS_URL, "info": INFO_URL}
TABLES = {"weather": "weather_raw", "status": "station_status_raw", "info": "station_information_raw"}


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def landing_rows(lines):
    """Landing rows per table name from ``(feed, loaded_at, payload)`` lines."""
    out = {name: [] for name in TABLES.values()}
    for feed, loaded, payload in lines:
        loaded_at = ts(loaded)
        logical = loaded_at.replace(second=0, microsecond=0) if loaded_at else None
        out[TABLES[feed]].append((logical, loaded_at, FEED_URLS[feed], payload))
    return out


def write_tables(spark: SparkSession, folder: Path, lines=GOLDEN, responses=(), build_runs=()) -> str:
    """Write landing tables (plus responses and build runs) as a table folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in landing_rows(lines).items():
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            str(folder / f"{name}.parquet"))
    spark.createDataFrame(list(responses), RESPONSES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        str(folder / "feed_responses.parquet"))
    spark.createDataFrame(list(build_runs), BUILD_RUNS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        str(folder / "build_runs.parquet"))
    return str(folder)
