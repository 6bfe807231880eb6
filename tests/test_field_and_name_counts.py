"""Counts of field types, shared names and weather conditions on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from feedyard.plans import feeds, stations, weather


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_station_fields_are_counted_by_their_json_type(spark):
    payloads = [
        '{"data": {"stations": [{"station_id": "1", "is_renting": 1}, {"station_id": 2, "is_renting": true}]}}',
        '{"data": {"stations": [{"station_id": "3", "is_renting": null}]}}',
        '{"data": {"stations": []}}',
        None,
    ]
    landing = spark.createDataFrame([("station_status", p) for p in payloads], "feed string, raw_json string")
    counts = {(r.field_name, r.json_type): r.n_elements for r in feeds.station_field_types(landing).collect()}
    assert counts == {
        ("station_id", "string"): 2, ("station_id", "integer"): 1,
        ("is_renting", "integer"): 1, ("is_renting", "boolean"): 1, ("is_renting", "null"): 1,
    }


def test_names_are_shared_whatever_their_case_and_spacing(spark):
    a, b = "http://x/a/station_information.json", "http://x/b/station_information.json"
    listed = [
        (a, "1", "Main  Street"), (a, "2", " main street"), (a, "2", "MAIN STREET"), (a, "3", "Straße"),
        (a, "4", "STRASSE"), (a, "5", "Alone"), (a, None, "Alone"), (a, "6", None), (a, "7", None),
        (b, "8", "Main Street"),
    ]
    info = spark.createDataFrame(listed, "feed_url string, station_id string, station_name string")
    assert rows(stations.station_name_duplicates(info)) == [
        ("http://x/a", "main street", 2), ("http://x/a", "strasse", 2)]


def test_conditions_are_counted_per_day(spark):
    day, noon = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 12)
    observed = [(noon, "Light Rain"), (noon, " light  rain "), (noon + dt.timedelta(days=1), "light rain"),
                (noon, None), (None, "mist")]
    stg = spark.createDataFrame(observed, "observed_at timestamp_ntz, weather_description string")
    assert rows(weather.weather_condition_counts(stg)) == sorted([
        (day, "light rain", 2), (day + dt.timedelta(days=1), "light rain", 1), (day, None, 1), (None, "mist", 1)], key=str)
