"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the landing tables (``weather_raw``, ``station_status_raw``,
``station_information_raw``) plus ``feed_responses`` and ``build_runs``, each as
``{base_dir}/{name}.parquet``. Jobs that store tables return what they read back
from storage. With ``spark.feedyard.stateDir`` set, a later call finds what the last
one stored; otherwise each writes to a fresh folder in the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.columns import system_url
from feedyard.operators.quality import not_null_failures, unique_failures
from feedyard.plans import (
    bikes,
    catalog_merge,
    compaction,
    feeds,
    incremental,
    mart_changes,
    marts,
    refresh,
    scheduled_run,
    service_gaps,
    staging,
    stations,
    weather,
)
from feedyard.plans.marts import LATEST_STATUS_COLUMNS
from feedyard.session import job_dir
from feedyard.sources.fetch import fetch_feeds as fetch, from_recordings
from feedyard.sources.landing import STATION_INFORMATION, STATION_STATUS, Catalog, all_landing
from feedyard.sources.responses import classify, ingest_feed, rejected_rows
from feedyard.sources.tables import replace
from feedyard.streaming import archive, pipelines


def _catalog(base_dir: str) -> Catalog:
    return Catalog(base_dir)


# ---- staging models -------------------------------------------------------------


def stg_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weather load typed into one flat observation row."""
    return staging.stg_weather(_catalog(base_dir).weather(spark))


def stg_station_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status load flattened into one row per reported station element."""
    return staging.stg_station_status(_catalog(base_dir).status(spark))


def stg_station_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest information load of each system flattened into one row per station."""
    return staging.stg_station_information(_catalog(base_dir).information(spark))


# ---- marts ----------------------------------------------------------------------


def _store_mart(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    return replace(df, job_dir(spark, name, base_dir), name)


def mart_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the daily weather mart, store it as a new version and return it."""
    return _store_mart(spark, base_dir, "mart_weather_daily", marts.mart_weather_daily(stg_weather(spark, base_dir)))


def mart_station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the station availability mart, store it as a new version and return it."""
    df = marts.mart_station_availability(
        stg_station_information(spark, base_dir), stg_station_status(spark, base_dir)
    )
    return _store_mart(spark, base_dir, "mart_station_availability", df)


def latest_station_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest status report of every station that ever reported, listed or not."""
    return marts.latest_station_status(stg_station_status(spark, base_dir)).select(*LATEST_STATUS_COLUMNS)


def latest_information_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest information load of each system, with its station count, unflattened."""
    return stations.latest_information_load(_catalog(base_dir).information(spark))


# ---- checks and the transform run ---------------------------------------------------


def check_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten declared data checks over staging models and marts, with failure counts."""
    return refresh.check_suite(refresh.build_models(spark, _catalog(base_dir)))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flattened status rows that fail the not-null check on station_id."""
    failing = not_null_failures(stg_station_status(spark, base_dir), "station_id")
    return failing.select(
        "logical_date", "loaded_at", "feed_url", "feed_last_updated_at",
        "num_bikes_available", "num_docks_available", "last_reported_at",
    )


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids listed more than once in a system's newest information load."""
    info = stg_station_information(spark, base_dir)
    return unique_failures(info, [system_url(), "station_id"], ["system_url", "station_id"])


def feeds_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's newest load, whether it loaded since the last good build, and whether all did."""
    return refresh.feeds_ready(spark, _catalog(base_dir))


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild, check and publish both marts; returns one summary row per mart."""
    return refresh.refresh_marts(spark, _catalog(base_dir), job_dir(spark, "refresh", base_dir))


def availability_mart_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations added, changed or removed in the availability mart since the last good build, stored as a table."""
    c = _catalog(base_dir)
    changes = mart_changes.availability_mart_changes(c.status(spark), c.information(spark), c.build_runs(spark))
    return _store_mart(spark, base_dir, "availability_mart_changes", changes)


# ---- bike analytics -----------------------------------------------------------------


def _availability_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return bikes.availability_rows(stg_station_information(spark, base_dir), stg_station_status(spark, base_dir))


def net_bike_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour, inferred from consecutive reports."""
    return bikes.net_bike_flow(stg_station_status(spark, base_dir))


def hourly_system_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred departures and arrivals per bike system and hour."""
    return bikes.hourly_system_flow(net_bike_flow(spark, base_dir))


def top_flow_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest stations of each system per day by departures plus arrivals."""
    return bikes.top_flow_stations(net_bike_flow(spark, base_dir))


def rebalancing_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renting stations that are nearly empty or nearly full right now."""
    return bikes.rebalancing_candidates(_availability_rows(spark, base_dir))


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which bikes to move from nearly full to nearly empty stations, nearest pairs first."""
    listed = stations.first_listed(_catalog(base_dir).information(spark))
    return bikes.rebalancing_plan(marts.mart_station_availability(listed, stg_station_status(spark, base_dir)))


def lost_departures_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures each station lost per day while it stood empty, by its usual rate at that hour."""
    return bikes.lost_departures_daily(stg_station_status(spark, base_dir))


def ebike_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of available bikes that are e-bikes, per system."""
    return bikes.ebike_share_daily(stg_station_status(spark, base_dir))


def system_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reporting and availability indicators per system."""
    return bikes.system_daily_kpis(stg_station_status(spark, base_dir))


def station_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bikes available per station for each hour of the day over all days."""
    return bikes.station_hour_of_day_profile(stg_station_status(spark, base_dir))


def station_hourly_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bike and dock statistics per station over the whole history."""
    return bikes.station_hourly_availability(stg_station_status(spark, base_dir))


def station_availability_by_system(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current totals of bikes, docks, empty and full stations per system."""
    return bikes.station_availability_by_system(_availability_rows(spark, base_dir))


def capacity_inconsistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed stations whose current counts are negative or contradict their capacity."""
    return bikes.capacity_inconsistency(_availability_rows(spark, base_dir))


def unlisted_status_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations that report status but are missing from their system's newest list."""
    return bikes.unlisted_status_stations(
        latest_station_status(spark, base_dir), stg_station_information(spark, base_dir)
    )


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations, capacity and current bikes per region of each system."""
    return bikes.region_summary(_availability_rows(spark, base_dir))


def stale_station_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose newest report lacks a report time or is over an hour old at load."""
    return bikes.stale_station_reports(latest_station_status(spark, base_dir))


def status_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct station reports, collapsing retried loads, stalled feeds and repeats."""
    return bikes.status_history_dedup(stg_station_status(spark, base_dir))


def approx_distinct_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based count of distinct reporting stations per system and day."""
    return bikes.approx_distinct_stations(stg_station_status(spark, base_dir))


def approx_bike_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentiles of bikes per report, per system."""
    return bikes.approx_bike_quantiles(stg_station_status(spark, base_dir))


def frozen_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of identical reports lasting a day or more (a stuck dock controller)."""
    return bikes.frozen_stations(stg_station_status(spark, base_dir))


def station_outage_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a station stopped renting, with their number of loads."""
    return bikes.station_outage_intervals(stg_station_status(spark, base_dir))


def station_time_weighted_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-weighted daily bikes per station and the time spent empty or full."""
    return bikes.station_time_weighted_daily(stg_station_status(spark, base_dir))


def station_uptime_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each UTC day every station was renting, weighted by time."""
    return bikes.station_uptime_daily(stg_station_status(spark, base_dir))


def status_forward_fill_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """State of every station at every 15-minute slot, carrying reports forward."""
    catalog = _catalog(base_dir)
    return bikes.status_forward_fill_grid(catalog.status(spark), stg_station_status(spark, base_dir))


def status_with_station_info_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status report with the station name and capacity current at its load."""
    c = _catalog(base_dir)
    return bikes.status_with_station_info_asof(staging.stg_station_status(c.status(spark)), c.status(spark), c.information(spark))


def availability_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The availability mart as it would have been published at the midpoint of
    the status history, from only the rows loaded by then."""
    catalog = _catalog(base_dir)
    status_raw, info_raw = catalog.status(spark), catalog.information(spark)
    cutoff = bikes.midpoint_load_time(status_raw)
    status_raw, info_raw = bikes.availability_as_of(status_raw, info_raw, cutoff)
    return marts.mart_station_availability(staging.stg_station_information(info_raw),
                                           staging.stg_station_status(status_raw))


# ---- station information history ------------------------------------------------------


def station_information_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute history of every station, stored as a new table version."""
    history = stations.station_information_scd2(_catalog(base_dir).information(spark))
    return _store_mart(spark, base_dir, "station_information_scd2", history)


def station_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored station catalog merged from every information load, active flags included."""
    return catalog_merge.merge_batches(
        spark, job_dir(spark, "station_catalog", base_dir), [_catalog(base_dir).information(spark)]
    )


def station_availability_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly availability per station with the name and capacity valid at that hour."""
    hourly = bikes.station_hourly_availability(stg_station_status(spark, base_dir))
    history = stations.station_information_scd2(_catalog(base_dir).information(spark))
    return stations.station_availability_history(hourly, history)


def station_adds_and_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations added to or removed from a system's list between consecutive loads."""
    return stations.station_adds_and_removals(_catalog(base_dir).information(spark))


def station_name_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station names shared within a system once case and spacing are ignored."""
    return stations.station_name_duplicates(stg_station_information(spark, base_dir))


def nearest_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other stations of each listed station by great-circle distance."""
    return stations.nearest_stations(_catalog(base_dir).information(spark))


def service_gaps_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time per station and day without a bike, or a free dock, there or within 500 metres."""
    located = stations.located_stations(_catalog(base_dir).information(spark))
    return service_gaps.service_gaps_daily(stg_station_status(spark, base_dir), located)


# ---- weather ---------------------------------------------------------------------------


def weather_daily_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily weather summary per weather location."""
    return weather.weather_daily_by_city(stg_weather(spark, base_dir))


def weather_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a weather location has no load."""
    return weather.weather_gaps(_catalog(base_dir).weather(spark))


def weather_repeated_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather observations loaded more than once per location."""
    return weather.weather_repeated_observations(stg_weather(spark, base_dir))


def weather_extremes_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three hottest and three coldest days of each weather location."""
    return weather.weather_extremes_by_city(weather_daily_by_city(spark, base_dir))


def weather_condition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of normalised weather descriptions across all locations."""
    return weather.weather_condition_counts(stg_weather(spark, base_dir))


def weather_observations_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct observation of each location, newest load kept."""
    return weather.weather_observations_dedup(stg_weather(spark, base_dir))


def system_weather_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather location nearest to each bike system's station centroid."""
    return weather.system_weather_location(stg_station_information(spark, base_dir),
                                           _catalog(base_dir).weather(spark))


def weather_availability_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bikes available per system next to that hour's local weather."""
    return weather.weather_availability_hourly(
        _catalog(base_dir).status(spark), stg_weather(spark, base_dir), system_weather_location(spark, base_dir)
    )


def status_asof_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status load with the newest local weather observation known at load time."""
    return weather.status_asof_weather(
        _catalog(base_dir).status(spark), stg_weather(spark, base_dir), system_weather_location(spark, base_dir)
    )


def daily_flow_vs_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily inferred flow per system next to that day's local weather."""
    return weather.daily_flow_vs_weather(
        net_bike_flow(spark, base_dir), weather_daily_by_city(spark, base_dir), stg_weather(spark, base_dir),
        system_weather_location(spark, base_dir),
    )


def weather_demand_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each weather condition raises or lowers a system's departures against their usual level."""
    return weather.weather_demand_effect(
        hourly_system_flow(spark, base_dir), stg_weather(spark, base_dir), system_weather_location(spark, base_dir)
    )


# ---- feed health ---------------------------------------------------------------------------


def _landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_landing(spark, _catalog(base_dir))


def stale_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed URLs whose newest load lags far behind the newest load of their feed."""
    return feeds.stale_feeds(_landing(spark, base_dir))


def feed_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads, late loads, empty payloads and the worst delay per feed URL and day."""
    return feeds.feed_health_daily(_landing(spark, base_dir))


def late_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows appended more than one feed interval after their scheduled slot."""
    return feeds.late_loads(_landing(spark, base_dir))


def load_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentiles of the delay between slot and load, per feed."""
    return feeds.load_latency_percentiles(_landing(spark, base_dir))


def missing_information_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a system has no station information load."""
    return feeds.missing_information_loads(_catalog(base_dir).information(spark))


def missing_status_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen-minute slots in which a system has no status load."""
    return feeds.missing_status_loads(_catalog(base_dir).status(spark))


def payload_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payload counts and byte volumes per feed URL."""
    return feeds.payload_size_stats(_landing(spark, base_dir))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level payload keys per feed with when they first and last appeared."""
    return feeds.schema_drift(_landing(spark, base_dir))


def field_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each field the models read is missing, per feed."""
    c = _catalog(base_dir)
    return feeds.field_null_rates(c.weather(spark), c.status(spark), c.information(spark))


def station_field_types(spark: SparkSession, base_dir: str) -> DataFrame:

    """How station fields are typed in the JSON (text or number ids, odd flags)."""
    c = _catalog(base_dir)
    landing = c.status(spark).withColumn("feed", F.lit(STATION_STATUS)).unionByName(
        c.information(spark).withColumn("feed", F.lit(STATION_INFORMATION))
    )
    return feeds.station_field_types(landing)


def system_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bike system with its feed URLs, load counts, time range and stations."""
    c = _catalog(base_dir)
    return feeds.system_catalog(c.status(spark), c.information(spark), stg_station_status(spark, base_dir),
                                stg_station_information(spark, base_dir))


def system_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per system and day: loads, repeated slots, empty or null payloads, elements."""
    return feeds.system_load_summary(_catalog(base_dir).status(spark))


def stuck_feed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status loads whose feed timestamp did not advance past earlier loads."""
    return feeds.stuck_feed_loads(_catalog(base_dir).status(spark))


def landing_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite each landing table without exact duplicates as a new version."""
    return compaction.compact_landing(spark, _catalog(base_dir), job_dir(spark, "compaction", base_dir))


def landing_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move bike landing rows that current availability no longer needs into an archive; counts per feed URL and day."""
    return archive.archive_landing(spark, _catalog(base_dir), job_dir(spark, "landing-archive", base_dir))


# ---- fetching and ingestion --------------------------------------------------------------------


def fetch_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final answer to every due request, from recorded answers instead of the network."""
    c = _catalog(base_dir)
    return fetch(c.requests(spark), from_recordings(c.recordings(spark)))


def feeds_to_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole run on recorded answers: fetch, land, and rebuild both marts once all feeds are fresh."""
    c = _catalog(base_dir)
    return scheduled_run.feeds_to_marts(spark, c, from_recordings(c.recordings(spark)), job_dir(spark, "feeds-to-marts", base_dir))


def _ingest(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    work = job_dir(spark, f"ingest-{feed}", base_dir)
    return ingest_feed(spark, _catalog(base_dir).responses(spark), feed, f"{work}/landing", f"{work}/quarantine")


def ingest_weather_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate weather responses and land each accepted one once; quarantine the rest."""
    return _ingest(spark, base_dir, "weather")


def ingest_station_status_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate status responses and land each accepted one once; quarantine the rest."""
    return _ingest(spark, base_dir, "station_status")


def ingest_station_information_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate information responses and land each accepted one once."""
    return _ingest(spark, base_dir, "station_information")


def payload_parse_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every response that cannot be landed, once, with the reason."""
    return rejected_rows(classify(_catalog(base_dir).responses(spark)))


# ---- streaming and incremental upkeep ------------------------------------------------------------


def stream_ingest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every accepted response exactly once from a stream, across restarts."""
    return pipelines.stream_ingest_responses(spark, _catalog(base_dir), job_dir(spark, "stream-ingest", base_dir))


def streaming_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily weather summary kept current from a stream of weather loads."""
    return pipelines.streaming_weather_daily(spark, _catalog(base_dir), job_dir(spark, "stream-weather", base_dir))


def streaming_system_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen-minute load and bike totals per system, kept current from a stream."""
    return pipelines.streaming_system_windows(spark, _catalog(base_dir), job_dir(spark, "stream-windows", base_dir))


def streaming_station_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current station availability kept current from status and information streams."""
    return pipelines.streaming_station_availability(
        spark, _catalog(base_dir), job_dir(spark, "stream-availability", base_dir)
    )


def incremental_status_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored flattened status history, extended only with unseen landing rows."""
    return pipelines.incremental_status_staging(spark, _catalog(base_dir), job_dir(spark, "status-staging", base_dir))


def incremental_weather_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily weather mart kept current by recomputing only touched days."""
    c = _catalog(base_dir)
    return incremental.refresh_weather_daily(
        spark, c.weather(spark), c.build_runs(spark), job_dir(spark, "weather-incremental", base_dir)
    )
