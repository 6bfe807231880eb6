"""Structured Streaming jobs over the landing tables and the response feed.

Each job keeps its progress (and any aggregation state) in a checkpoint folder,
so stopping and restarting it resumes where it stopped. None uses a watermark:
late rows are never dropped, they update the group they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.columns import floor_time, to_day
from feedyard.plans import marts, staging
from feedyard.plans.marts import LATEST_STATUS_COLUMNS
from feedyard.plans.weather import load_bikes
from feedyard.sources.landing import FEEDS, FEED_TABLES, STATION_INFORMATION, STATION_STATUS, WEATHER, Catalog
from feedyard.sources.responses import LANDED_SCHEMA, QUARANTINE_SCHEMA, accepted_rows, classify, rejected_rows
from feedyard.sources.tables import replace
from feedyard.streaming.sinks import read_partitions, read_state, write_partitions
from feedyard.streaming.sources import landing_stream, responses_stream

WINDOW_COLUMNS = ("system_url", "window_start", "n_loads", "n_elements", "total_bikes")
WINDOWS_SCHEMA = "system_url string, window_start timestamp_ntz, n_loads bigint, n_elements bigint, total_bikes bigint"
LATEST_SCHEMA = (
    "system_url string, station_id string, loaded_at timestamp_ntz, feed_last_updated_at timestamp_ntz, "
    "num_bikes_available bigint, num_ebikes_available bigint, num_docks_available bigint, is_renting boolean, "
    "is_returning boolean, last_reported_at timestamp_ntz"
)
NEWEST_INFO_SCHEMA = "feed_url string, loaded_at timestamp_ntz, raw_json string, logical_date timestamp_ntz"


def _run(query_writer, checkpoint: str, once: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle


def _keep_state(groups: DataFrame, checkpoint: str) -> None:
    """Run a streaming aggregation whose result is read from its state."""
    _run(groups.writeStream.outputMode("update").format("noop"), checkpoint)


# ---- daily weather summary ----------------------------------------------------------------


def streaming_weather_daily(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Keep the daily weather summary current while weather loads stream in.

    The state holds exact per-day sums, so a late observation simply updates its
    own day. The stored summary is partitioned by day, and each micro-batch
    replaces the days that it changed.
    """
    stream = staging.stg_weather(landing_stream(spark, catalog, WEATHER, **read))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitions(marts.finish_weather_daily(batch), f"{work_dir}/weather_daily", "weather_date")

    partials = marts.weather_daily_partials(stream)
    _run(partials.writeStream.outputMode("update").foreachBatch(on_batch), f"{work_dir}/checkpoints/weather_daily")
    return read_weather_daily(spark, work_dir)


def read_weather_daily(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored daily summary as of the last micro-batch; empty before the first."""
    stored = read_partitions(spark, f"{work_dir}/weather_daily", marts.MART_WEATHER_DAILY_SCHEMA)
    return stored.select(*marts.MART_WEATHER_DAILY_COLUMNS).orderBy(F.asc_nulls_last("weather_date"))


# ---- fifteen-minute system windows ------------------------------------------------------------


def streaming_system_windows(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Fifteen-minute tumbling windows of ``loaded_at`` per bike system, read from the stream's state."""
    rows = load_bikes(landing_stream(spark, catalog, STATION_STATUS, **read))
    windows = rows.groupBy("system_url", floor_time("loaded_at", 900).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_loads"), F.sum("n_elements"), F.sum("load_bikes"))
    checkpoint = f"{work_dir}/checkpoints/system_windows"
    _keep_state(windows, checkpoint)
    state = read_state(spark, checkpoint, "n_loads", "n_elements", "total_bikes")
    return spark.createDataFrame([], WINDOWS_SCHEMA) if state is None else state.toDF(*WINDOW_COLUMNS)


# ---- current station availability --------------------------------------------------------------


def _newest_info_state(info: DataFrame) -> DataFrame:
    """Newest information load per feed; ties broken exactly as the batch staging model."""
    best = F.max(F.struct("loaded_at", F.col("raw_json").isNotNull().alias("_has"), "raw_json", "logical_date"))
    return info.groupBy("feed_url").agg(best.alias("_b"))


def _best_rows(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """The chosen row of every group of an aggregation that keeps one row per group."""
    state, columns = read_state(spark, checkpoint, "_best"), spark.createDataFrame([], schema).columns
    if state is None:
        return spark.createDataFrame([], schema)
    return state.select(*(c if c in state.columns else F.col(f"_best.{c}").alias(c) for c in columns))


def streaming_station_availability(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Keep current availability up to date while status and information loads stream in.

    Two streams keep one row per station (its latest report) and one per system
    (its newest station list) in their state stores, and write nothing else: a
    micro-batch costs the groups that it changes.
    """
    status = staging.stg_station_status(landing_stream(spark, catalog, STATION_STATUS, **read))
    _keep_state(marts.latest_station_status(status), f"{work_dir}/checkpoints/status")
    info = landing_stream(spark, catalog, STATION_INFORMATION, **read)
    _keep_state(_newest_info_state(info), f"{work_dir}/checkpoints/information")
    return publish_availability(spark, work_dir)


def publish_availability(spark: SparkSession, work_dir: str) -> DataFrame:
    """Publish availability as of the last completed micro-batch of both streams."""
    latest = _best_rows(spark, f"{work_dir}/checkpoints/status", LATEST_SCHEMA)
    newest = _best_rows(spark, f"{work_dir}/checkpoints/information", NEWEST_INFO_SCHEMA)
    info = staging.information_station_rows(newest).select(*staging.STG_INFORMATION_COLUMNS)
    mart = marts.availability(info, latest.select(*LATEST_STATUS_COLUMNS))
    return replace(mart.select(*marts.MART_AVAILABILITY_COLUMNS), work_dir, "station_availability")


# ---- response ingestion ----------------------------------------------------------------------------

# Partitions of the landing and quarantine tables that the stream writes.
ARRIVAL = ("received_on", "batch_id")


def landing_path(work_dir: str, feed: str) -> str:
    return f"{work_dir}/landing/{FEED_TABLES[feed]}"


def stream_ingest_responses(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Land every accepted response exactly once in its feed's landing table.

    The stream keeps no list of ids. Copies of a response share its arrival time, so
    one delivered again, however late, is found among the ids stored for that day:
    the lookup reads one column of the days that the micro-batch holds. Each
    micro-batch overwrites only its own partitions and doesn't count them as
    stored, so a replay after a failure gives the same result.
    """
    targets = {feed: (landing_path(work_dir, feed), LANDED_SCHEMA) for feed in FEEDS}
    quarantine = f"{work_dir}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("received_on", F.to_date("received_at"))
        days = [row[0] for row in batch.select("received_on").distinct().collect()]
        for path, schema in [*targets.values(), (quarantine, QUARANTINE_SCHEMA)]:
            stored = read_partitions(spark, path, f"{schema}, received_on date, batch_id bigint")
            stored = stored.where(F.col("received_on").isin(days) & (F.col("batch_id") != batch_id))
            batch = batch.join(stored.select("response_id"), "response_id", "left_anti")
        classified = classify(batch).persist()
        arrival = [F.to_date("received_at").alias("received_on"), F.lit(batch_id).cast("bigint").alias("batch_id")]
        try:
            for feed, (path, _) in targets.items():
                rows = accepted_rows(classified.where(F.col("feed") == feed)).withColumn("received_at", F.col("loaded_at"))
                write_partitions(rows.select("*", *arrival).drop("received_at"), path, *ARRIVAL)
            write_partitions(rejected_rows(classified).select("*", *arrival), quarantine, *ARRIVAL)
        finally:
            classified.unpersist()

    _run(responses_stream(spark, catalog, **read).writeStream.foreachBatch(on_batch), f"{work_dir}/checkpoints/responses")
    return read_ingested(spark, work_dir)


def read_ingested(spark: SparkSession, work_dir: str) -> DataFrame:
    out = None
    for feed in FEEDS:
        part = read_partitions(spark, landing_path(work_dir, feed), LANDED_SCHEMA).select(
            "response_id", F.lit(feed).alias("feed"), "logical_date", "loaded_at", "feed_url", "raw_json"
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    columns = [part.split()[0] for part in QUARANTINE_SCHEMA.split(", ")]
    return read_partitions(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA).select(*columns)


# ---- incremental flattened status history -----------------------------------------------------------


def incremental_status_staging(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Extend the stored flattened status history with landing rows not seen before.

    The file source's checkpoint records which landing files every increment
    consumed, and the Parquet sink's commit log makes each increment visible
    atomically, exactly once; the table is partitioned by UTC date of the slot.
    """
    target = f"{work_dir}/stg_station_status"
    flat = staging.stg_station_status(landing_stream(spark, catalog, STATION_STATUS, **read))
    flat = flat.withColumn("load_date", to_day("logical_date"))
    writer = flat.writeStream.format("parquet").option("path", target).partitionBy("load_date")
    _run(writer, f"{work_dir}/checkpoints/status_staging")
    return spark.read.schema(flat.schema).parquet(target).select(*staging.STG_STATUS_COLUMNS)

