"""Landing rows that current station availability no longer needs move to an archive.

Every increment takes the landing files that no earlier one saw and the rows that were
live so far, and stores both parts of the outcome at once, in partitions of its own.
What readers see changes only when the increment is recorded as complete: the archived
rows of all complete increments and the live rows of the last one. An increment that
fails midway is repeated under the same number and replaces what it left behind, so no
row is lost or doubled.

An archived row can never be needed again, since whatever lands later only raises the
newest load times. Live rows of earlier increments stay in storage, unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.columns import system_url, to_day
from feedyard.functions.payload import as_epoch_ntz
from feedyard.plans.staging import status_elements
from feedyard.session import stored
from feedyard.sources.landing import LANDING_SCHEMA, STATION_INFORMATION, STATION_STATUS, Catalog
from feedyard.streaming.sinks import read_partitions, write_partitions
from feedyard.streaming.sources import landing_stream

COLUMNS = ("logical_date", "loaded_at", "feed_url", "raw_json")


def mark_status(rows: DataFrame) -> DataFrame:
    """``archived``: whether no element of a status load is its station's latest report.

    Reports that tie for the latest keep all their loads live. Only loads as new as some
    station's latest report are looked into a second time. What the payloads are joined with
    is stored first: its size is known then, so a short list goes to the payloads instead of
    the payloads being moved and sorted.
    """
    def reported(loads: DataFrame, *keep: str) -> DataFrame:
        found = status_elements(loads, *keep).where("e.station_id IS NOT NULL").select(
            *keep, system_url().alias("_system"), F.col("e.station_id").alias("_station"),
            as_epoch_ntz(F.col("e.last_reported")).alias("_reported"))
        return found.withColumn("_report", F.struct("loaded_at", F.col("_reported").isNull(), "_reported"))

    latest = stored(reported(rows, "feed_url", "loaded_at").groupBy("_system", "_station").agg(F.max("_report").alias("_report")), "latest")
    moments = stored(latest.select("_system", F.col("_report.loaded_at").alias("loaded_at")).distinct(), "moments")
    key = ["feed_url", "loaded_at", "_digest"]
    rows = rows.withColumn("_digest", F.sha2("raw_json", 256))
    recent = rows.withColumn("_system", system_url()).join(moments, ["_system", "loaded_at"], "left_semi").drop("_system")
    needed = reported(recent, *key).join(latest, ["_system", "_station", "_report"], "left_semi").select(*key).distinct()
    needed = stored(needed, "needed")
    marked = rows.join(needed.withColumn("archived", F.lit(False)), key, "left")
    return marked.select(*COLUMNS, F.coalesce("archived", F.lit(True)).alias("archived"))


def mark_information(rows: DataFrame) -> DataFrame:
    """``archived``: whether a feed has a newer station list."""
    newest = stored(rows.groupBy("feed_url").agg(F.max("loaded_at").alias("_newest")), "newest")
    return rows.join(newest, "feed_url").select(*COLUMNS, (F.col("loaded_at") < F.col("_newest")).alias("archived"))


MARKS = {STATION_STATUS: mark_status, STATION_INFORMATION: mark_information}


def last_increment(spark: SparkSession, work_dir: str, feed: str) -> int:
    """Number of the last complete increment, -1 before the first."""
    done = read_partitions(spark, f"{work_dir}/{feed}/complete", "increment bigint")
    return done.agg(F.coalesce(F.max("increment"), F.lit(-1))).first()[0]


def split_landing(spark: SparkSession, work_dir: str, feed: str) -> DataFrame:
    """All landing rows taken over so far, with ``archived``; a filter on it reads only that part."""
    last = last_increment(spark, work_dir, feed)
    rows = read_partitions(spark, f"{work_dir}/{feed}/rows", f"{LANDING_SCHEMA}, increment bigint, archived boolean")
    shown = F.when(F.col("archived"), F.col("increment") <= last).otherwise(F.col("increment") == last)
    return rows.where(shown).select(*COLUMNS, "archived")


def live_rows(spark: SparkSession, work_dir: str, feed: str) -> DataFrame:
    """The landing rows that current availability is built from."""
    return split_landing(spark, work_dir, feed).where(~F.col("archived")).drop("archived")


def archive_landing(spark: SparkSession, catalog: Catalog, work_dir: str, **read) -> DataFrame:
    """Take over new landing rows of both bike feeds; returns live and archived rows per feed URL and day."""
    for feed, mark in MARKS.items():
        def on_batch(batch: DataFrame, number: int) -> None:
            if number <= last_increment(spark, work_dir, feed):
                return
            rows = mark(batch.unionByName(live_rows(batch.sparkSession, work_dir, feed)))
            write_partitions(rows.withColumn("increment", F.lit(number)), f"{work_dir}/{feed}/rows", "increment", "archived")
            spark.range(number, number + 1).toDF("increment").write.mode("append").parquet(f"{work_dir}/{feed}/complete")

        stream = landing_stream(spark, catalog, feed, **read).writeStream.foreachBatch(on_batch)
        stream.option("checkpointLocation", f"{work_dir}/{feed}/progress").trigger(availableNow=True).start().awaitTermination()
    counts = [
        split_landing(spark, work_dir, feed).groupBy(F.lit(feed).alias("feed"), "feed_url", to_day("logical_date").alias("day")).agg(
            F.count_if(~F.col("archived")).alias("n_live"), F.count_if("archived").alias("n_archived"))
        for feed in MARKS]
    return counts[0].unionByName(counts[1])
