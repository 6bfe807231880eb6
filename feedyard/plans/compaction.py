"""Rewrite the landing tables without exact duplicate rows.

Each table is grouped on all four envelope columns (NULLs equal, payload text
compared exactly) and written with an ``n_copies`` count as a new complete
version; readers switch to it only after the write has committed, and a failed
rewrite leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.feeds import landing_compaction
from feedyard.sources.landing import FEED_TABLES, FEEDS, Catalog
from feedyard.sources.tables import replace


def compact_landing(spark: SparkSession, catalog: Catalog, target_dir: str) -> DataFrame:
    """Compact all three landing tables; returns the stored rows with their feed."""
    out = None
    for feed in FEEDS:
        rows = landing_compaction(catalog.landing(spark, feed).withColumn("feed", F.lit(feed)))
        rows = rows.select("logical_date", "loaded_at", "feed_url", "raw_json", "n_copies")
        stored = replace(rows, target_dir, FEED_TABLES[feed]).select(F.lit(feed).alias("feed"), "logical_date", "loaded_at", "feed_url", "raw_json", "n_copies")
        out = stored if out is None else out.unionByName(stored)
    return out
