"""A stored station catalog kept current by merging batches of information loads.

The catalog keeps one row per station with its attributes in the newest load that lists
it, and one row per system (without a station id) for the system's newest load. Both are
maxima over loads, so batches may arrive in any order and more than once, and a merge
parses only the batch: its stations are compared with the stored rows. The merged
catalog is published as a whole, so inserts, updates and deactivations of a batch
become visible together.

Of loads with the same load time the one with the greater text is newer. The loads are
logged for this; the log is read only for the load times of a batch. Should the
catalog be missing, it is built again from the log.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import moment, system_url
from feedyard.plans.staging import information_station_rows
from feedyard.plans.stations import ATTRIBUTES
from feedyard.sources.tables import append_new, read_published, replace

LOG_SCHEMA = "system_url string, feed_url string, loaded_at timestamp_ntz, payload_sha string, raw_json string"
LOAD = ("system_url", "loaded_at", "payload_sha")
CATALOG = "catalog"


def _seen_in(loads: DataFrame) -> DataFrame:
    """A row for every station that a load lists (its first element), and one for the load itself."""
    listed = information_station_rows(loads, *LOAD).where(F.col("station_id").isNotNull())
    first = listed.groupBy(*LOAD, "station_id").agg(F.min(F.struct("_pos", *ATTRIBUTES)).alias("e"))
    stations = first.select(*LOAD, "station_id", *(F.col(f"e.{a}").alias(a) for a in ATTRIBUTES))
    return stations.unionByName(loads.select(*LOAD), allowMissingColumns=True).withColumn("first_seen_at", F.col("loaded_at"))


def _places(log: DataFrame, loads: DataFrame) -> DataFrame:
    """The order among logged loads of one system and load time, where there are several."""
    first, last = loads.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is None:
        return log.limit(0).select(*LOAD, F.lit(0).alias("place"))
    same_time = log.where(F.col("loaded_at").between(moment(first), moment(last)))
    several = same_time.groupBy("system_url", "loaded_at").agg(F.count("*").alias("n")).where("n > 1")
    order = Window.partitionBy("system_url", "loaded_at").orderBy("raw_json")
    return same_time.join(several, ["system_url", "loaded_at"], "left_semi").select(*LOAD, F.row_number().over(order).alias("place"))


def _with_activity(rows: DataFrame) -> DataFrame:
    """The stations among the stored rows, active if their system's newest load lists them."""
    newest = rows.where("station_id is null").select("system_url", F.struct("loaded_at", "payload_sha").alias("newest"))
    return rows.where("station_id is not null").join(newest, "system_url").select(
        "system_url", "station_id", *ATTRIBUTES, "first_seen_at", F.col("loaded_at").alias("last_seen_at"),
        (F.struct("loaded_at", "payload_sha") == F.col("newest")).alias("is_active"))


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of information landing rows; returns the published catalog."""
    log_path = f"{state_dir}/load_log"
    loads = batch.where(F.col("raw_json").isNotNull()).select(
        system_url().alias("system_url"), "feed_url", "loaded_at",
        F.sha2("raw_json", 256).alias("payload_sha"), "raw_json",
    ).dropDuplicates(list(LOAD))
    append_new(loads, log_path, list(LOAD), LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)

    stored = read_published(spark, state_dir, CATALOG)
    new = loads if stored is not None else log
    rows = _seen_in(new)
    if stored is not None:
        rows = stored.unionByName(rows.select(*stored.columns))
    ranked = rows.join(_places(log, new), list(LOAD), "left")
    best = F.max(F.struct("loaded_at", F.coalesce("place", F.lit(0)), "payload_sha", *ATTRIBUTES)).alias("b")
    merged = ranked.groupBy("system_url", "station_id").agg(best, F.min("first_seen_at").alias("first_seen_at"))
    kept = ("loaded_at", "payload_sha", *ATTRIBUTES)
    return _with_activity(replace(
        merged.select("system_url", "station_id", *(F.col(f"b.{c}").alias(c) for c in kept), "first_seen_at"), state_dir, CATALOG))


def merge_batches(spark: SparkSession, state_dir: str, batches: Iterable[DataFrame]) -> DataFrame:
    result = None
    for batch in batches:
        result = merge_batch(spark, state_dir, batch)
    return result
