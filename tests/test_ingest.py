"""Response validation, idempotent batch ingestion and exactly-once stream ingestion."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedyard.sources.landing import RESPONSES_SCHEMA, Catalog
from feedyard.sources.responses import classify, ingest_feed, scheduled_time
from feedyard.streaming.pipelines import read_quarantine, stream_ingest_responses

STATUS_URL = "https://bikes.test/gbfs/en/station_status.json"
T0 = dt.datetime(2026, 3, 16, 4, 15, 1)

# Response bodies made up for the test, including deliberately broken ones.
BODIES = {
    1: (200, '{"last_updated":1,"data":{"stations":[]}}', None),
    2: (200, '{\n  "last_updated": 1,\n  "data": {"stations": [\n    {"station_id": "a"}\n  ]}\n}\n', None),
    3: (503, "<html>busy</html>", "http_error"),
    4: (200, None, "empty"),
    5: (200, "  \n\t ", "empty"),
    6: (200, "{bad", "malformed"),
    7: (200, '{"last_updated":1,"data":{"stations":[{"station_id":"a"', "malformed"),
    8: (200, '{"a":1,"a":2}', "malformed"),
    9: (200, '{"data":{"stations":[{"x":1,"x":1}]}}', "malformed"),
    10: (200, '{"a":1}{"b":2}', "malformed"),
    11: (200, '{"a":1}]', "malformed"),
    12: (200, '{"a":1},{"b":2}', "malformed"),
    13: (200, "[1,2]", "malformed"),
    14: (200, '"text"', "malformed"),
    15: (404, "", "http_error"),
}


def responses(spark, ids=None, copies=1, shift=0):
    rows = []
    for rid, (code, body, _) in BODIES.items():
        if ids is not None and rid not in ids:
            continue
        for c in range(copies):
            rows.append((rid, "station_status", STATUS_URL, "2026-03-16T04:15:00+02:00",
                         T0 + dt.timedelta(seconds=rid + shift), code, body))
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_reasons(spark):
    got = {r.response_id: r.reason for r in classify(responses(spark, copies=2)).collect()}
    assert got == {rid: reason for rid, (_, _, reason) in BODIES.items()}


def test_logical_date_keeps_written_time(spark):
    df = spark.createDataFrame([("2026-03-16 04:15:00+00:00",), ("2026-03-16T04:15:00-05:30",), ("2026-03-16 04:15:00",)],
                               "s string")
    assert {r[0] for r in df.select(scheduled_time(F.col("s"))).collect()} == {dt.datetime(2026, 3, 16, 4, 15)}


def test_batch_ingest_is_idempotent(spark, tmp_path):
    landing, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    first = ingest_feed(spark, responses(spark, copies=3), "station_status", landing, quarantine)
    assert sorted(r.response_id for r in first.collect()) == [1, 2]
    again = ingest_feed(spark, responses(spark, copies=2), "station_status", landing, quarantine)
    assert again.count() == 2
    assert spark.read.parquet(quarantine).count() == len(BODIES) - 2
    landed = {r.response_id: r for r in again.collect()}
    assert json.loads(landed[2].raw_json) == json.loads(BODIES[2][1])
    assert landed[1].logical_date == dt.datetime(2026, 3, 16, 4, 15)
    assert landed[1].loaded_at == T0 + dt.timedelta(seconds=1)


def test_stream_ingest_survives_restarts_and_redelivery(spark, tmp_path):
    source = tmp_path / "tables" / "feed_responses.parquet"
    work = str(tmp_path / "work")
    catalog = Catalog(str(tmp_path / "tables"))
    responses(spark, ids={1, 3, 6}).write.parquet(str(source), mode="append")
    stream_ingest_responses(spark, catalog, work)
    # A restart with a new file that redelivers earlier responses and adds new ones.
    responses(spark, ids={1, 2, 3, 8}, copies=2, shift=100).write.parquet(str(source), mode="append")
    out = stream_ingest_responses(spark, catalog, work)
    # A restart with nothing new changes nothing.
    out = stream_ingest_responses(spark, catalog, work)
    assert sorted(r.response_id for r in out.collect()) == [1, 2]
    landed = {r.response_id: r for r in out.collect()}
    assert landed[1].loaded_at == T0 + dt.timedelta(seconds=1)
    quarantined = read_quarantine(spark, work)
    assert sorted(r.response_id for r in quarantined.collect()) == [3, 6, 8]
    assert out.where("feed = 'station_status'").count() == 2


def test_landing_tables_views_and_raw_append(spark, tmp_path):
    from feedyard.sources.landing import LANDING_SCHEMA, FEED_TABLES, append_raw, register_views
    from feedyard.sources.tables import create_landing_tables

    paths = create_landing_tables(spark, str(tmp_path), {t: LANDING_SCHEMA for t in FEED_TABLES.values()})
    assert all(spark.read.parquet(p).count() == 0 for p in paths.values())
    # A made-up payload appended twice: the landing table keeps both copies.
    payload = spark.createDataFrame(
        [("2026-03-16 04:15:00+00:00", STATUS_URL, '{"last_updated":1,"data":{"stations":[{"station_id":"a"}]}}')],
        "logical_date string, feed_url string, body string")
    append_raw(payload, paths["station_status_raw"])
    append_raw(payload, paths["station_status_raw"])
    landed = spark.read.schema(LANDING_SCHEMA).parquet(paths["station_status_raw"]).collect()
    assert len(landed) == 2 and all(r.loaded_at is not None for r in landed)
    names = register_views(spark, Catalog(str(tmp_path), suffix=""), prefix="t_")
    assert spark.sql("select count(*) from t_stg_station_status").first()[0] == 2
    assert set(names) == {"t_stg_weather", "t_stg_station_status", "t_stg_station_information"}


def test_stream_ingest_in_many_micro_batches(spark, tmp_path):
    source = tmp_path / "tables" / "feed_responses.parquet"
    work = str(tmp_path / "work")
    catalog = Catalog(str(tmp_path / "tables"))
    for ids in ({1, 6}, {1, 2}, {2, 3, 8}, {1, 2, 6}):
        responses(spark, ids=ids, shift=len(ids)).coalesce(1).write.parquet(str(source), mode="append")
    out = stream_ingest_responses(spark, catalog, work, max_files_per_trigger=1)
    assert sorted(r.response_id for r in out.collect()) == [1, 2]
    assert sorted(r.response_id for r in read_quarantine(spark, work).collect()) == [3, 6, 8]
    commits = [p for p in (tmp_path / "work" / "checkpoints" / "responses" / "commits").iterdir()
               if not p.name.startswith(".")]
    assert len(commits) == 4


def test_replayed_micro_batch_adds_nothing(spark, tmp_path):
    source = tmp_path / "tables" / "feed_responses.parquet"
    work = tmp_path / "work"
    catalog = Catalog(str(tmp_path / "tables"))
    responses(spark, ids={1, 2, 3}).coalesce(1).write.parquet(str(source), mode="append")
    stream_ingest_responses(spark, catalog, str(work))
    # Simulate a crash after the batch wrote its output but before it committed:
    # without its commit marker the batch is run again on restart.
    folder = work / "checkpoints" / "responses" / "commits"
    last = sorted(p for p in folder.iterdir() if p.name.isdigit())[-1]
    for marker in (last, folder / f".{last.name}.crc"):
        if marker.exists():
            marker.unlink()
    out = stream_ingest_responses(spark, catalog, str(work))
    assert sorted(r.response_id for r in out.collect()) == [1, 2]
    assert sorted(r.response_id for r in read_quarantine(spark, str(work)).collect()) == [3]


def test_streamed_landing_tables_feed_the_models(spark, tmp_path):
    from feedyard.plans import staging

    source = tmp_path / "tables" / "feed_responses.parquet"
    work = tmp_path / "work"
    responses(spark, ids={1, 2, 3}).coalesce(1).write.parquet(str(source), mode="append")
    stream_ingest_responses(spark, Catalog(str(tmp_path / "tables")), str(work))
    landed = Catalog(str(work / "landing"), suffix="")
    assert staging.stg_station_status(landed.status(spark)).count() == 1
    assert landed.status(spark).columns == ["logical_date", "loaded_at", "feed_url", "raw_json"]
