"""Jobs that store tables find what their last call stored when the session names a state folder."""

from __future__ import annotations

from collections import Counter

import pytest

from feedyard import jobs
from feedyard.session import STATE_DIR, job_dir
from feedyard.sources.tables import database, published_version

PUBLISHED = {
    "mart_weather_daily": ("mart_weather_daily", "mart_weather_daily"),
    "mart_station_availability": ("mart_station_availability", "mart_station_availability"),
    "landing_compaction": ("compaction", "weather_raw"),
    "station_catalog_upsert": ("station_catalog", "catalog"),
}
CONTINUED = (
    "refresh_marts", "ingest_weather_responses", "ingest_station_status_responses",
    "ingest_station_information_responses", "stream_ingest_responses", "streaming_weather_daily",
    "streaming_system_windows", "streaming_station_availability", "incremental_status_staging",
    "incremental_weather_daily", "feeds_to_marts", "landing_archive",
)


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set(STATE_DIR, str(tmp_path))
    yield tmp_path
    spark.conf.unset(STATE_DIR)


@pytest.mark.parametrize("name", [*PUBLISHED, *CONTINUED])
def test_second_call_continues_from_the_first(spark, test_data, state, name):
    # The smaller tables hold no weather responses, and none holds information responses.
    base = str(test_data / ("sf0.1" if name.startswith("ingest") else "sf0.001"))
    run = getattr(jobs, name)
    first = Counter(map(str, run(spark, base).collect()))
    before = None
    if name in PUBLISHED:
        job, table = PUBLISHED[name]
        folder = job_dir(spark, job, base)
        before = published_version(spark, folder, table)
    assert first or name == "ingest_station_information_responses"
    assert Counter(map(str, run(spark, base).collect())) == first
    assert len(list(state.iterdir())) == 1
    if before:
        assert published_version(spark, folder, table) != before
        home = database(spark, folder)
        assert spark.table(f"{home}.{table}_previous").count() == spark.table(f"{home}.{table}").count() == spark.table(before).count()


def test_inputs_and_jobs_keep_apart(spark, state):
    places = {job_dir(spark, job, base) for job in ("a", "b") for base in ("/x", "/x/", "/y")}
    assert len(places) == 4


def test_without_a_state_folder_every_call_starts_afresh(spark):
    assert job_dir(spark, "a", "/x") != job_dir(spark, "a", "/x")
