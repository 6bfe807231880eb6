"""Declarative data checks: not-null and unique, counted in one pass per model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A ``not_null`` or ``unique`` check on ``column`` of ``model``.

    ``unique_key`` lists the columns that together form the checked value; it
    defaults to the column itself (a station id is unique within its system).
    """

    model: str
    column: str
    check: str
    unique_key: tuple[str | Column, ...] = ()


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """The failing rows of a not-null check."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, key: Sequence[str | Column], names: Sequence[str]) -> DataFrame:
    """Values (non-NULL in ``names[-1]``) held by more than one row, with ``n_records``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    keyed = df.select(*[c.alias(n) for c, n in zip(cols, names)])
    grouped = keyed.where(F.col(names[-1]).isNotNull()).groupBy(*names).agg(F.count(F.lit(1)).alias("n_records"))
    return grouped.where(F.col("n_records") > 1)


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One report row per check: failures and passed (= no failures).

    All not-null checks of a model are counted in a single aggregation; each
    unique check is one grouping whose partial counts are combined map-side.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        df = models[model]
        nn = [c for c in model_checks if c.check == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"c{i}") for i, c in enumerate(nn)])
            stack = ", ".join(f"'{c.column}', c{i}" for i, c in enumerate(nn))
            parts.append(
                counts.selectExpr(f"stack({len(nn)}, {stack}) as (column_name, failures)")
                .withColumn("model", F.lit(model))
                .withColumn("check_name", F.lit("not_null"))
            )
        for c in model_checks:
            if c.check != "unique":
                continue
            key = c.unique_key or (c.column,)
            names = [f"k{i}" for i in range(len(key) - 1)] + [c.column]
            failing = unique_failures(df, key, names)
            parts.append(
                failing.agg(F.count(F.lit(1)).alias("failures"))
                .withColumn("model", F.lit(model))
                .withColumn("column_name", F.lit(c.column))
                .withColumn("check_name", F.lit("unique"))
            )
    report = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    for part in parts[2:]:
        report = report.unionByName(part)
    return report.select(
        "model",
        "column_name",
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
