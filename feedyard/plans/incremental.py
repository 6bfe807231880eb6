"""Incremental upkeep of the daily weather mart.

Only the UTC days touched by weather rows loaded after the watermark (the newest
weather load seen by the last successful build) are recomputed, from all rows of
those days, and swapped into the stored mart; the other days are carried over.
The merged mart is written as a new version and published at once, and the new
watermark is recorded in a build log only after that.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.columns import moment
from feedyard.plans import marts, staging
from feedyard.plans.refresh import last_successful_baseline
from feedyard.sources.landing import BUILD_RUNS_SCHEMA, WEATHER
from feedyard.sources.tables import path_exists, read_published, replace


def weather_watermark(spark: SparkSession, build_runs: DataFrame, log_path: str):
    """Newest weather ``loaded_at`` of the last successful build, including our own log."""
    runs = build_runs
    if path_exists(spark, log_path):
        runs = runs.unionByName(spark.read.schema(BUILD_RUNS_SCHEMA).parquet(log_path))
    baseline = last_successful_baseline(runs).where(F.col("feed") == WEATHER)
    row = baseline.select("baseline_loaded_at").first()
    return row[0] if row else None


def _same_day(left: DataFrame, days: DataFrame, how: str) -> DataFrame:
    cond = left["weather_date"].eqNullSafe(days["_day"])
    return left.join(days, cond, how)


def refresh_weather_daily(spark: SparkSession, weather_raw: DataFrame, build_runs: DataFrame,
                          work_dir: str) -> DataFrame:
    name = "mart_weather_daily"
    stored = read_published(spark, work_dir, name)
    log_path = f"{work_dir}/build_log"
    watermark = weather_watermark(spark, build_runs, log_path)
    loaded = F.col("loaded_at")
    # Rows without a load time can't be told from those of earlier runs, so their days are always redone.
    if stored is None:
        seen = loaded.isNull() if watermark is None else (loaded.isNull() | (loaded <= moment(watermark)))
        stored = replace(marts.mart_weather_daily(staging.stg_weather(weather_raw.where(seen))), work_dir, name)
    fresh = F.lit(True) if watermark is None else (loaded.isNull() | (loaded > moment(watermark)))
    new_rows = staging.stg_weather(weather_raw.where(fresh))
    days = new_rows.select(F.to_date("observed_at").alias("_day")).distinct()
    if days.isEmpty():
        return stored
    all_rows = staging.stg_weather(weather_raw).withColumn("weather_date", F.to_date("observed_at"))
    touched_rows = _same_day(all_rows, days, "left_semi").drop("weather_date")
    recomputed = marts.mart_weather_daily(touched_rows)
    kept = _same_day(stored, days, "left_anti")
    merged = replace(kept.unionByName(recomputed).orderBy(F.asc_nulls_last("weather_date")), work_dir, name)
    newest = weather_raw.agg(F.max("loaded_at")).first()[0]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(0, WEATHER, now, now, newest, "success")], BUILD_RUNS_SCHEMA)
    record.write.mode("append").parquet(log_path)
    return merged
