"""Streaming readers for the landing tables and the response feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.sources.landing import FEED_TABLES, LANDING_SCHEMA, RESPONSES_SCHEMA, Catalog


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, catalog: Catalog, name: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` with a declared schema.

    A table stored as a directory is read as it grows; a table stored as a single
    file is read through its folder with a name filter.
    """
    path = catalog.path(name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, filename = path.rpartition("/")
        return reader.option("pathGlobFilter", filename).parquet(folder)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, catalog: Catalog, feed: str, **kw) -> DataFrame:
    return read_stream(spark, catalog, FEED_TABLES[feed], LANDING_SCHEMA, **kw)


def responses_stream(spark: SparkSession, catalog: Catalog, **kw) -> DataFrame:
    return read_stream(spark, catalog, "feed_responses", RESPONSES_SCHEMA, **kw)
