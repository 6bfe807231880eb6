"""Where streams leave their results, and how their state is read.

:func:`write_partitions` stores a micro-batch by overwriting only the partitions that it
holds. A batch replayed after a failure replaces its own output, nothing else is
rewritten, and a batch costs the same however large the table has grown.

:func:`read_state` reads the groups of a streaming aggregation from the stream's own
checkpoint, as of its last completed micro-batch, so they need no second copy in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.sources.tables import path_exists


def write_partitions(batch: DataFrame, path: str, *columns: str) -> None:
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before the first write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_state(spark: SparkSession, checkpoint: str, *values: str) -> DataFrame | None:
    """Keys of the aggregation and its aggregates under the names ``values``; None before the first micro-batch."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    state = spark.read.format("statestore").load(checkpoint)
    # The state names aggregates by their functions, several of them alike; the cast names them by place.
    named = [T.StructField(name, field.dataType) for name, field in zip(values, state.schema["value"].dataType)]
    return state.select("key.*", F.col("value").cast(T.StructType(named)).alias("value")).select(
        *state.schema["key"].dataType.names, "value.*")
