"""What a build changes in the availability mart since the last successful one, for systems that follow it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.columns import moment, null_high, system_url
from feedyard.plans import marts
from feedyard.plans.refresh import last_successful_baseline
from feedyard.plans.staging import stg_station_status
from feedyard.plans.stations import first_listed
from feedyard.sources.landing import STATION_INFORMATION, STATION_STATUS

KEYS = ("system_url", "station_id")
VALUES = tuple(c for c in marts.MART_AVAILABILITY_COLUMNS if c not in KEYS)


def _latest_then_and_now(stg_status: DataFrame, seen: Column) -> tuple[DataFrame, DataFrame]:
    """The newest report of every station among the rows ``seen`` before and among all, from one pass over the history."""
    columns = [c for c in marts.LATEST_STATUS_COLUMNS if c not in KEYS]
    order = [part.alias(f"_o{i}") for i, part in enumerate([*null_high("loaded_at"), *null_high("last_reported_at")])]
    row = F.struct(*order, *columns)
    groups = stg_status.where(F.col("station_id").isNotNull()).groupBy(system_url().alias("system_url"), "station_id").agg(
        F.max(F.when(seen, row)).alias("then"), F.max(row).alias("now"))
    return tuple(groups.where(f"{when} is not null").select(*KEYS, *(F.col(f"{when}.{c}").alias(c) for c in columns)) for when in ("then", "now"))


def availability_mart_changes(status_raw: DataFrame, information_raw: DataFrame, build_runs: DataFrame) -> DataFrame:
    """Stations ``added``, ``removed`` or ``changed`` since the last successful build, with the new mart's values.

    The old mart is worked out from the rows that the build had seen, so no copy of it is needed.
    """
    baseline = dict(last_successful_baseline(build_runs).collect())
    seen = lambda feed: F.lit(False) if baseline.get(feed) is None else F.col("loaded_at") <= moment(baseline[feed])
    before, now = _latest_then_and_now(stg_station_status(status_raw), seen(STATION_STATUS))

    def mart(information: DataFrame, latest: DataFrame, name: str) -> DataFrame:
        rows = marts.availability(first_listed(information), latest)
        return rows.select(*KEYS, F.struct(*VALUES).alias(name))

    old = mart(information_raw.where(seen(STATION_INFORMATION)), before, "old")
    both = old.join(mart(information_raw, now, "new"), list(KEYS), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*KEYS, change.alias("change"), *(F.col(f"new.{c}").alias(c) for c in VALUES))
