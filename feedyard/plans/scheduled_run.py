"""The whole scheduled run: fetch the due feeds, land their answers, and rebuild the marts once all feeds are fresh."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.refresh import MART_AVAILABILITY, MART_WEATHER, feeds_ready, refresh_marts
from feedyard.sources.fetch import Transport, fetch_feeds
from feedyard.sources.landing import FEED_TABLES, FEEDS, STATION_INFORMATION, STATION_STATUS, WEATHER, Catalog
from feedyard.sources.responses import classify, land_classified

MART_FEEDS = {MART_WEATHER: (WEATHER,), MART_AVAILABILITY: (STATION_STATUS, STATION_INFORMATION)}
SUMMARY_SCHEMA = "model string, n_landed bigint, all_fresh boolean, row_count bigint, failed_checks bigint, published boolean"


def land_answers(answers: DataFrame, landed: str, quarantine: str) -> dict[str, int]:
    """Append accepted answers to their feed's table under ``landed`` and the others to ``quarantine``.

    Returns the number of accepted answers per feed. Answers that are stored already
    count but are not appended again.
    """
    classified = classify(answers).persist()
    try:
        for feed in FEEDS:
            land_classified(classified.where(F.col("feed") == feed), f"{landed}/{FEED_TABLES[feed]}", quarantine)
        return dict(classified.where("reason is null").groupBy("feed").count().collect())
    finally:
        classified.unpersist()


def feeds_to_marts(spark: SparkSession, catalog: Catalog, transport: Transport, work_dir: str) -> DataFrame:
    """One summary row per mart: answers landed for it, whether all feeds were fresh, and what was built.

    Nothing is built unless all three landing tables, with this run's answers, hold
    loads newer than the last successful build saw. Marts of earlier runs then stay
    as they are, as does a mart whose checks fail.
    """
    counts = land_answers(fetch_feeds(catalog.requests(spark), transport), f"{work_dir}/landing", f"{work_dir}/quarantine")
    catalog = replace(catalog, landed=f"{work_dir}/landing")
    fresh = feeds_ready(spark, catalog).first()["all_fresh"]
    built = {row["model"]: row for row in refresh_marts(spark, catalog, f"{work_dir}/marts").collect()} if fresh else {}
    rows = []
    for model, feeds in MART_FEEDS.items():
        row = built.get(model, {"row_count": None, "failed_checks": None, "published": False})
        rows.append((model, sum(counts.get(f, 0) for f in feeds), fresh, row["row_count"], row["failed_checks"], row["published"]))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
