"""Stored tables: published versions behind views, create-if-absent and idempotent appends.

A published table is a view over one complete version. Every build is saved as a
table of its own (``saveAsTable``) and may be checked before the view is replaced, which
is a single change in the session's catalog: readers see the old version or the new one,
and a failed build or check changes nothing. The version before stays readable as
``{name}_previous``. Versions, their view and their files lie in one database per folder.

With a catalog that outlives the session (a metastore), published tables do too.
Versions no view shows any longer are left for ``DROP TABLE``.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def database(spark: SparkSession, folder: str) -> str:
    """The database whose tables lie in ``folder``, created if absent."""
    folder = folder.rstrip("/")
    readable = re.sub(r"\W+", "_", folder.rpartition("/")[2]).lower()
    name = f"{readable}_{hashlib.sha256(folder.encode()).hexdigest()[:8]}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return f"`{name}`"


def save_version(df: DataFrame, folder: str, name: str) -> str:
    """Save ``df`` as a new version of ``name`` that no view shows yet; returns the version's table."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    table = f"{database(df.sparkSession, folder)}.`{name}_{stamp}_{uuid.uuid4().hex[:8]}`"
    df.write.format("parquet").saveAsTable(table)
    return table


def published_version(spark: SparkSession, folder: str, name: str) -> str | None:
    """The version's table that ``name`` shows now; None before the first."""
    view = f"{database(spark, folder)}.`{name}`"
    if not spark.catalog.tableExists(view):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('version')").first()["value"]


def publish(spark: SparkSession, folder: str, name: str, version: str) -> None:
    """Show ``version`` as ``name``, and the one shown before as ``{name}_previous``."""
    home, before = database(spark, folder), published_version(spark, folder, name)
    for view, table in ((f"{name}_previous", before), (name, version)):
        if table:
            spark.sql(f"CREATE OR REPLACE VIEW {home}.`{view}` TBLPROPERTIES ('version' = '{table}') AS SELECT * FROM {table}")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    version = published_version(spark, folder, name)
    return None if version is None else spark.table(version)


def replace(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Save and publish ``df`` as ``name``; returns what was stored."""
    version = save_version(df, folder, name)
    publish(df.sparkSession, folder, name, version)
    return df.sparkSession.table(version)


def ensure_table(spark: SparkSession, path: str, schema: str, partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, key: str | list[str], schema: str) -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    Rerunning with the same input appends nothing. The anti-join reads only the
    key columns of the stored table.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    ensure_table(spark, path, schema)
    existing = spark.read.schema(schema).parquet(path).select(*keys)
    fresh = df.join(existing, keys, "left_anti")
    fresh.write.mode("append").parquet(path)


def create_landing_tables(spark: SparkSession, base_dir: str, tables: dict[str, str]) -> dict[str, str]:
    """Create every landing table (name -> schema) under ``base_dir`` unless it exists."""
    paths = {}
    for name, schema in tables.items():
        paths[name] = f"{base_dir.rstrip('/')}/{name}"
        ensure_table(spark, paths[name], schema)
    return paths
