"""Fetching with bounded retries, and the run from due requests to published marts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedyard import jobs
from feedyard.plans.scheduled_run import feeds_to_marts
from feedyard.sources.fetch import fetch_feeds, from_recordings, over_http
from feedyard.sources.landing import BUILD_RUNS_SCHEMA, RECORDINGS_SCHEMA, REQUESTS_SCHEMA, Catalog
from feedyard.sources.responses import QUARANTINE_SCHEMA
from feedyard.sources.tables import read_published
from golden import GOLDEN, write_tables

SLOT = dt.datetime(2026, 5, 3)
URLS = {"weather": "https://weather.test/w?lat=1&lon=2", "station_status": "https://bikes.test/gbfs/en/station_status.json",
        "station_information": "https://bikes.test/gbfs/en/station_information.json"}
# Answers made up for the test.
WEATHER = '{"dt":1777766400,"name":"X","main":{"temp":3.0}}'
STATIONS = '{"last_updated":1777766400,"data":{"stations":[{"station_id":"A","name":"Ash","capacity":9,"num_bikes_available":4}]}}'


def requests(spark, feeds, copies=2):
    return spark.createDataFrame([(i, feed, URLS[feed], SLOT) for i, feed in enumerate(feeds)] * copies, REQUESTS_SCHEMA)


def recordings(spark, answers):
    """Rows from {(request, attempt): (status, body)}, each of them twice."""
    rows = [(i, n, SLOT + dt.timedelta(minutes=5 * n), status, body) for (i, n), (status, body) in answers.items()]
    return spark.createDataFrame(rows * 2, RECORDINGS_SCHEMA)


def test_failed_requests_are_sent_again_at_most_twice(spark):
    answers = {
        (0, 1): (200, "a"), (0, 2): (200, "never asked for"),
        (1, 1): (503, "busy"), (1, 2): (200, "b"),
        (2, 2): (500, "x"), (2, 3): (404, "gone"), (2, 4): (200, "too late"),
        (3, 1): (429, "slow down"), (3, 2): (429, "slow down"),
        (5, 1): (200, None),
    }
    feeds = ["weather"] * 6
    got = fetch_feeds(requests(spark, feeds), from_recordings(recordings(spark, answers))).collect()
    assert sorted((r.response_id, r.attempts, r.status_code, r.body) for r in got) == [
        (0, 1, 200, "a"), (1, 2, 200, "b"), (2, 3, 404, "gone"), (3, 3, 599, None), (4, 3, 599, None), (5, 1, 200, None)]
    assert {r.logical_date for r in got} == {str(SLOT)}


def test_every_distinct_request_goes_out_once_an_attempt(spark, tmp_path):
    log = tmp_path / "sent"

    def get(url):
        with open(log, "a") as out:
            out.write(url + "\n")
        return (200, "{}") if "weather" in url else (500, None)

    answers = fetch_feeds(requests(spark, list(URLS)), over_http(get, retry_delay_s=0))
    assert answers.count() == answers.distinct().count() == 3
    sent = log.read_text().splitlines()
    assert {url: sent.count(url) for url in URLS.values()} == {URLS["weather"]: 1, URLS["station_status"]: 3, URLS["station_information"]: 3}


@pytest.fixture
def tables(spark, tmp_path):
    runs = [(1, feed, dt.datetime(2026, 5, 2, 9), dt.datetime(2026, 5, 2, 9), dt.datetime(2026, 5, 2, 9), "success") for feed in URLS]
    return Catalog(write_tables(spark, tmp_path / "t", GOLDEN, build_runs=runs))


def run(spark, tables, answers, work):
    transport = from_recordings(recordings(spark, answers))
    requests(spark, list(URLS)).write.mode("overwrite").parquet(tables.path("feed_requests"))
    return {r.model: r for r in feeds_to_marts(spark, tables, transport, work).collect()}


def test_marts_are_built_once_all_feeds_are_fresh(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    missing = {(0, 1): (200, WEATHER), (1, 1): (200, STATIONS), (2, 1): (200, STATIONS[:-3])}
    for row in run(spark, tables, missing, work).values():
        assert (row.n_landed, row.all_fresh, row.row_count, row.failed_checks, row.published) == (1, False, None, None, False)
    assert read_published(spark, f"{work}/marts", "mart_weather_daily") is None
    assert [r.reason for r in spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine").collect()] == ["malformed"]

    complete = missing | {(2, 1): (200, STATIONS)}
    work = str(tmp_path / "next")
    first = run(spark, tables, complete, work)
    assert all(row.all_fresh and row.published for row in first.values())
    assert (first["mart_weather_daily"].n_landed, first["mart_station_availability"].n_landed) == (1, 2)
    assert run(spark, tables, complete, work) == first
    stations = read_published(spark, f"{work}/marts", "mart_station_availability").where("system_url like '%bikes.test%'").collect()
    assert [(r.station_id, r.num_bikes_available, r.capacity) for r in stations] == [("A", 4, 9)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_on_the_sample_tables(spark, test_data, size):
    folder = str(test_data / size)
    if not (test_data / size).exists():
        pytest.skip(f"no {size}")
    accepted = 0
    for row in jobs.fetch_feeds(spark, folder).where("feed = 'weather' and status_code = 200").collect():
        try:
            accepted += isinstance(json.loads(row.body or ""), dict)
        except ValueError:
            pass
    got = {r.model: r for r in jobs.feeds_to_marts(spark, folder).collect()}
    assert set(got) == {"mart_weather_daily", "mart_station_availability"}
    assert got["mart_weather_daily"].n_landed == accepted
