"""Relational building blocks composed by the models.

"Latest row per key" is an aggregation, not a window: ``max`` over a struct whose
leading fields are the ordering keys keeps exactly one row per group and is
combined map-side before the shuffle, so a hot key (one system or station holding
a large share of the rows) is pre-reduced in every task instead of being shipped
whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import floor_time



def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` lists sort-key expressions compared left to right (use
    :func:`feedyard.functions.null_high` to rank NULL above every value). Full
    ties are broken by the ``values`` themselves, so the choice is deterministic.
    ``extra`` aggregates (aliased) are computed in the same pass and kept.
    """
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(v).alias(v) for v in values if v not in keys]
    best = F.max(F.struct(*order_fields, *value_fields)).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra)
    extra_names = [c for c in out.columns if c not in keys and c != "_best"]
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values if v not in keys], *extra_names)


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[Column],
    right_values: Sequence[str],
    bucket_seconds: int | None = 86400,
) -> DataFrame:
    """As-of join: every left row gets the right row of the same key with the
    greatest ``right_time`` at or before its ``left_time``; equal times are ranked
    by ``right_order``. Left rows without a match get NULLs.

    Both sides are stacked and sorted by time, and a running ``max`` carries the
    best right row forward onto the left rows, so nothing is paired and the cost
    is linear. The sort is partitioned by key *and* time bucket, which bounds the
    work of one task even when one key holds a large share of all rows; the best
    right row of earlier buckets is carried into each bucket from a per-bucket
    summary (one row per key and bucket), so matches across bucket edges are kept.
    Right rows with a NULL key or time never match. With ``bucket_seconds=None``
    the sort is partitioned by key alone, which suits fine-grained keys such as a
    single station, where no key holds much of the data.
    """
    if bucket_seconds is None:
        return _asof_by_key(left, right, keys, left_time, right_time, right_order, right_values)

    def bucket(c: str) -> Column:
        return floor_time(c, bucket_seconds)

    payload = F.struct(
        F.col(right_time).alias("_t"),
        *[c.alias(f"_r{i}") for i, c in enumerate(right_order)],
        *[F.col(v).alias(v) for v in right_values],
    )
    r = right.where(F.col(right_time).isNotNull())
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    r = r.select(*keys, bucket(right_time).alias("_bucket"), F.col(right_time).alias("_time"), payload.alias("_p"))
    payload_type = r.schema["_p"].dataType

    left_struct = F.struct(*[F.col(c) for c in left.columns])
    l_rows = left.select(
        *keys,
        bucket(left_time).alias("_bucket"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(payload_type).alias("_p"),
        left_struct.alias("_l"),
    )
    left_type = l_rows.schema["_l"].dataType

    # Best right row of each bucket, and the best of all strictly earlier buckets.
    per_bucket = r.groupBy(*keys, "_bucket").agg(F.max("_p").alias("_p"))
    wanted = l_rows.select(*keys, "_bucket").distinct().withColumn("_p", F.lit(None).cast(payload_type))
    summary = per_bucket.withColumn("_has", F.lit(1)).unionByName(wanted.withColumn("_has", F.lit(0)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket", "_has").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.withColumn("_p", F.max("_p").over(earlier))
        .where((F.col("_has") == 0) & F.col("_p").isNotNull())
        .select(*keys, "_bucket", F.col("_p._t").alias("_time"), F.lit(0).alias("_side"), "_p",
                F.lit(None).cast(left_type).alias("_l"))
    )
    r_rows = r.select(*keys, "_bucket", "_time", F.lit(0).alias("_side"), "_p",
                      F.lit(None).cast(left_type).alias("_l"))
    stacked = r_rows.unionByName(carried).unionByName(l_rows)
    running = Window.partitionBy(*keys, "_bucket").orderBy("_time", "_side").rowsBetween(
        Window.unboundedPreceding, 0
    )
    matched = stacked.withColumn("_m", F.max("_p").over(running)).where(F.col("_side") == 1)
    matched = matched.withColumn("_m", F.when(F.col("_time").isNotNull(), F.col("_m")))
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                          *[F.col(f"_m.{v}").alias(v) for v in right_values])


def _asof_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[Column],
    right_values: Sequence[str],
) -> DataFrame:
    payload = F.struct(
        F.col(right_time).alias("_t"),
        *[c.alias(f"_r{i}") for i, c in enumerate(right_order)],
        *[F.col(v).alias(v) for v in right_values],
    )
    r = right.where(F.col(right_time).isNotNull())
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    r = r.select(*keys, F.col(right_time).alias("_time"), payload.alias("_p"))
    payload_type = r.schema["_p"].dataType
    l_rows = left.select(
        *keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.lit(None).cast(payload_type).alias("_p"), F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
    )
    r_rows = r.select(*keys, "_time", F.lit(0).alias("_side"), "_p",
                      F.lit(None).cast(l_rows.schema["_l"].dataType).alias("_l"))
    running = Window.partitionBy(*keys).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, 0)
    matched = r_rows.unionByName(l_rows).withColumn("_m", F.max("_p").over(running)).where(F.col("_side") == 1)
    matched = matched.withColumn("_m", F.when(F.col("_time").isNotNull(), F.col("_m")))
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                          *[F.col(f"_m.{v}").alias(v) for v in right_values])


def expand_range(
    df: DataFrame, first: Column, last: Column, keys: Sequence[str], chunk: int, alias: str = "_k"
) -> DataFrame:
    """One row per integer from ``first`` to ``last`` (inclusive) for every row.

    The range is cut into spans of ``chunk`` numbers that are spread across tasks
    by ``keys`` before they are expanded, so no row or task materialises a long
    range at once.
    """
    spans = df.withColumn("_first", first).withColumn("_last", last).where(F.col("_first") <= F.col("_last"))
    count = F.col("_last") - F.col("_first")
    spans = spans.withColumn("_span", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           F.floor(count / chunk).cast("bigint"))))
    lo = F.col("_first") + F.col("_span") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk - 1), F.col("_last"))
    spread = spans.repartition(*keys, "_span")
    out = spread.withColumn(alias, F.explode(F.sequence(lo, hi)))
    return out.drop("_first", "_last", "_span")
