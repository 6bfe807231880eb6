"""Time in which riders found nothing at a station nor within walking distance of it.

A station's reports are first cut down to the moments at which what it offers changes.
Only these runs are handed to the stations nearby, so the history is parsed and shuffled
once and what is copied to neighbours grows with changes, not with reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import add_seconds, micros_between, to_day
from feedyard.operators.geo import within
from feedyard.plans.bikes import STATION, dealt, reports

WALK_M = 500.0


def offer_runs(stg_status: DataFrame) -> DataFrame:
    """Maximal stretches of time in which a station offers the same: ``start``, ``end``, ``bike``, ``dock``.

    A load time holds until the station's next one, and the last holds no time. At a load
    time with several reports, one that offers something is enough.
    """
    def offered(count: str, flag: str):
        return F.coalesce(F.bool_or((F.col(count) > 0) & F.col(flag)), F.lit(False))

    rows = reports(stg_status, "loaded_at").select(
        *STATION, "loaded_at", "num_bikes_available", "num_docks_available", "is_renting", "is_returning")
    moments = dealt(rows, *STATION).groupBy(*STATION, "loaded_at").agg(
        offered("num_bikes_available", "is_renting").alias("bike"), offered("num_docks_available", "is_returning").alias("dock"))
    station = Window.partitionBy(*STATION)
    order = station.orderBy("loaded_at")
    state = F.struct("bike", "dock")
    changes = moments.withColumn("_last", F.max("loaded_at").over(station)).withColumn("_before", F.lag(state).over(order))
    changes = changes.where((F.col("loaded_at") < F.col("_last")) & ~F.col("_before").eqNullSafe(state))
    end = F.coalesce(F.lead("loaded_at").over(order), F.col("_last"))
    return changes.select(*STATION, F.col("loaded_at").alias("start"), end.alias("end"), "bike", "dock")


def service_gaps_daily(stg_status: DataFrame, located: DataFrame, metres: float = WALK_M) -> DataFrame:
    """Per station and UTC day with reports: seconds covered, and those without a bike or a free dock
    there or at any other of the ``located`` stations of its system at most ``metres`` away.

    ``located`` holds ``system_url, id, lat, lon``.
    """
    near = within(located, ["system_url"], metres)
    pairs = near.unionByName(located.select("system_url", "id", F.col("id").alias("neighbor_id")))
    shown = pairs.select("system_url", F.col("id").alias("centre"), F.col("neighbor_id").alias("station_id"))
    own = F.col("station_id") == F.col("centre")
    centre = Window.partitionBy("system_url", "centre")
    offers = offer_runs(stg_status).join(shown, STATION).select("system_url", "centre", own.alias("own"), "start", "end", "bike", "dock")
    own = F.col("own")
    runs = dealt(offers, "system_url", "centre").select(
        "*",
        F.min(F.when(own, F.col("start"))).over(centre).alias("_from"), F.max(F.when(own, F.col("end"))).over(centre).alias("_to"))
    held = runs.where(F.col("_from").isNotNull()).withColumn("start", F.greatest("start", "_from")).withColumn("end", F.least("end", "_to"))
    days = held.where(F.col("start") < F.col("end")).withColumn("day", F.explode(F.sequence(to_day("start"), to_day("end"))))
    midnight = F.col("day").cast("timestamp_ntz")
    pieces = days.withColumn("start", F.greatest("start", midnight)).withColumn("end", F.least("end", add_seconds(midnight, 86400)))
    pieces = pieces.where(F.col("start") < F.col("end"))
    earlier = Window.partitionBy("system_url", "centre", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)

    def served(kind: str):
        """Microseconds that this piece adds to those already served by pieces before it."""
        reached = F.greatest(F.col("start"), F.max(F.when(F.col(kind), F.col("end"))).over(earlier))
        return F.when(F.col(kind), F.greatest(micros_between(reached, F.col("end")), F.lit(0))).otherwise(0)

    daily = pieces.select(
        "system_url", "centre", "day", F.when(F.col("own"), micros_between("start", "end")).otherwise(0).alias("_us"),
        served("bike").alias("_bike"), served("dock").alias("_dock"),
    ).groupBy("system_url", "centre", "day").agg(*(F.sum(c).alias(c) for c in ("_us", "_bike", "_dock")))
    neighbors = near.groupBy("system_url", F.col("id").alias("centre")).agg(F.count("*").alias("n_neighbors"))
    return daily.join(neighbors, ["system_url", "centre"], "left").select(
        "system_url", F.col("centre").alias("station_id"), "day", F.coalesce("n_neighbors", F.lit(0)).alias("n_neighbors"),
        (F.col("_us") / 1e6).alias("covered_s"), ((F.col("_us") - F.col("_bike")) / 1e6).alias("no_bike_s"),
        ((F.col("_us") - F.col("_dock")) / 1e6).alias("no_dock_s"))
