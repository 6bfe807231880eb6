"""Bike-share analytics over the flattened status history and the marts.

Per-station time series (flows, outages, frozen runs, time-weighted availability)
hash-partition the flattened history by station once, reduce it to one *kept*
report per station and load time, and order each station's rows by load time;
every later window and aggregation reuses that partitioning, so the history is
shuffled once, and a window partition is a single station, never a whole system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import (
    add_seconds,
    floor_time,
    micros_between,
    moment,
    seconds_between,
    system_url,
    to_day,
)
from feedyard.operators.matching import nearest_first
from feedyard.operators.relational import asof_latest
from feedyard.plans import marts
from feedyard.plans.staging import information_station_rows

STATION = ["system_url", "station_id"]


def reports(stg_status: DataFrame, *required: str) -> DataFrame:
    """Status rows with a station id (and the ``required`` fields), keyed by system."""
    rows = stg_status.where(F.col("station_id").isNotNull())
    for name in required:
        rows = rows.where(F.col(name).isNotNull())
    return rows.withColumn("system_url", system_url())


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, to as many partitions as the session sets for shuffles.

    The number is given, since adaptive execution merges partitions by their compressed
    size, and a station's repetitive history takes many times more memory once it is sorted.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def kept_reports(stg_status: DataFrame, *required: str) -> DataFrame:
    """One report per station and ``loaded_at`` among those with the ``required`` fields:
    greatest ``last_reported_at`` (NULL highest), then most bikes, then most docks.

    The rows are hash-partitioned by station once; the de-duplication window and
    every later per-station window (ordered by ``loaded_at``) reuse that
    partitioning and sort order, so the flattened history is shuffled only once.
    """
    rows = reports(stg_status, *required).select(
        *STATION, "loaded_at", "num_bikes_available", "num_docks_available", "last_reported_at", "is_renting"
    )
    same_load = Window.partitionBy(*STATION, "loaded_at").orderBy(
        F.col("last_reported_at").isNull().desc(), F.desc("last_reported_at"),
        F.desc_nulls_last("num_bikes_available"), F.desc_nulls_last("num_docks_available"), F.desc_nulls_last("is_renting"),
    )
    ranked = dealt(rows, *STATION).withColumn("_rn", F.row_number().over(same_load))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def _steps(kept: DataFrame) -> DataFrame:
    w = Window.partitionBy(*STATION).orderBy("loaded_at")
    prev = F.lag("num_bikes_available").over(w)
    return kept.withColumn("delta", F.col("num_bikes_available") - prev).where(F.col("delta").isNotNull())


def net_bike_flow(stg_status: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour inferred from consecutive reports."""
    steps = _steps(kept_reports(stg_status, "num_bikes_available")).withColumn("hour", floor_time("loaded_at", 3600))
    delta = F.col("delta")
    return steps.groupBy(*STATION, "hour").agg(
        F.sum(F.when(delta < 0, -delta).otherwise(0)).cast("bigint").alias("departures"),
        F.sum(F.when(delta > 0, delta).otherwise(0)).cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("n_steps"),
    )


def hourly_system_flow(flow: DataFrame) -> DataFrame:
    return flow.groupBy("system_url", "hour").agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.count(F.lit(1)).alias("n_stations"),
    )


def top_flow_stations(flow: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` stations of each system and day by departures plus arrivals."""
    daily = flow.groupBy(*STATION, to_day("hour").alias("day")).agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
    ).withColumn("turnover", F.col("departures") + F.col("arrivals"))
    w = Window.partitionBy("system_url", "day").orderBy(F.desc("turnover"), F.asc("station_id"))
    ranked = daily.withColumn("flow_rank", F.row_number().over(w)).where(F.col("flow_rank") <= top)
    return ranked.select(
        "system_url", "day", "flow_rank", "station_id", "departures", "arrivals", "turnover"
    )


def rebalancing_candidates(mart: DataFrame) -> DataFrame:
    pct = F.col("pct_bikes_available")
    need = F.when(pct < 10, "empty_soon").when(pct > 90, "full_soon")
    rows = mart.where(F.col("is_renting") & pct.isNotNull()).withColumn("need", need)
    return rows.where(F.col("need").isNotNull()).select(
        "system_url", "station_id", "station_name", "capacity", "num_bikes_available",
        "num_docks_available", "pct_bikes_available", "need",
    )


def rebalancing_plan(mart: DataFrame) -> DataFrame:
    """Moves of bikes from nearly full to nearly empty stations of a system, the nearest pairs first.

    Both kinds aim at half of their capacity. ``mart`` lists every station once.
    """
    half = F.floor(F.col("capacity") / 2)
    surplus = F.col("num_bikes_available") - half
    gives = F.col("need") == "full_soon"
    located = mart.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("station_id").isNotNull())
    stations = rebalancing_candidates(located).where(F.when(gives, surplus > 0).otherwise(surplus < 0))
    places = stations.join(located.select(*STATION, "latitude", "longitude"), STATION).select(
        F.col("system_url").alias("group"), F.col("station_id").alias("id"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), surplus.alias("amount"))
    return nearest_first(places).select(
        F.col("group").alias("system_url"), F.col("giver").alias("from_station_id"), F.col("taker").alias("to_station_id"),
        F.col("moved").alias("n_bikes"), "distance_m")


def lost_departures_daily(stg_status: DataFrame) -> DataFrame:
    """Departures that each station lost per day while it stood empty.

    A station's usual rate for an hour of day comes from the steps that began with bikes. The
    steps are summed per station, day and hour of day first, so rates and losses are
    worked out on these sums without another shuffle.
    """
    by_time = Window.partitionBy(*STATION).orderBy("loaded_at")
    before, since = F.lag("num_bikes_available").over(by_time), F.lag("loaded_at").over(by_time)
    steps = kept_reports(stg_status, "num_bikes_available").select(
        *STATION, to_day("loaded_at").alias("day"), F.hour("loaded_at").alias("hour"), before.alias("before"),
        (before - F.col("num_bikes_available")).alias("gone"), micros_between(since, F.col("loaded_at")).alias("micros"),
    ).where("before is not null")
    empty = F.col("before") <= 0
    hours = steps.groupBy(*STATION, "day", "hour").agg(
        F.sum(F.when(empty, F.col("micros")).otherwise(0)).alias("empty"),
        F.sum(F.when(~empty, F.col("micros")).otherwise(0)).alias("stocked"),
        F.sum(F.when(~empty & (F.col("gone") > 0), F.col("gone")).otherwise(0)).alias("departures"),
    )
    usual = Window.partitionBy(*STATION, "hour")
    rate = F.sum("departures").over(usual) / F.nullif(F.sum("stocked").over(usual), F.lit(0))
    return hours.withColumn("rate", rate).groupBy(*STATION, "day").agg(
        (F.sum("empty") / 1e6).alias("empty_s"),
        F.coalesce(F.sum(F.col("empty") * F.col("rate")), F.lit(0.0)).alias("lost_departures"),
        (F.sum(F.when(F.col("rate").isNull(), F.col("empty")).otherwise(0)) / 1e6).alias("unrated_s"),
    )


def ebike_share_daily(stg_status: DataFrame) -> DataFrame:
    rows = stg_status.withColumn("system_url", system_url())
    daily = rows.groupBy("system_url", to_day("logical_date").alias("day")).agg(
        F.coalesce(F.sum("num_bikes_available"), F.lit(0)).cast("bigint").alias("total_bikes"),
        F.coalesce(F.sum("num_ebikes_available"), F.lit(0)).cast("bigint").alias("total_ebikes"),
    )
    share = F.when(F.col("total_bikes") != 0, F.col("total_ebikes") / F.col("total_bikes"))
    return daily.withColumn("ebike_share", share.cast("double"))


def system_daily_kpis(stg_status: DataFrame) -> DataFrame:
    rows = stg_status.withColumn("system_url", system_url())
    bikes = F.col("num_bikes_available")
    daily = rows.groupBy("system_url", to_day("logical_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("station_id").alias("n_stations"),
        F.avg(bikes).alias("avg_bikes"),
        F.count_if(bikes == 0).alias("_zero"),
        F.count(bikes).alias("_with_bikes"),
        F.count_if(~F.col("is_renting")).alias("_not_renting"),
        F.count("is_renting").alias("_with_renting"),
    )
    return daily.select(
        "system_url", "day", "n_reports", "n_stations", "avg_bikes",
        F.when(F.col("_with_bikes") > 0, F.col("_zero") / F.col("_with_bikes")).alias("zero_bike_share"),
        F.when(F.col("_with_renting") > 0, F.col("_not_renting") / F.col("_with_renting")).alias("not_renting_share"),
    )


def station_hour_of_day_profile(stg_status: DataFrame) -> DataFrame:
    rows = reports(stg_status, "num_bikes_available")
    return rows.groupBy(*STATION, F.hour("logical_date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("num_bikes_available").alias("avg_bikes"),
    )


def station_hourly_availability(stg_status: DataFrame) -> DataFrame:
    rows = reports(stg_status, "num_bikes_available")
    return rows.groupBy(*STATION, floor_time("logical_date", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("num_bikes_available").alias("avg_bikes"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.avg("num_docks_available").alias("avg_docks"),
    )


def availability_rows(stg_information: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Mart rows with the extra ``region_id`` and ``has_status`` columns."""
    return marts.availability(stg_information, marts.latest_station_status(stg_status))


def station_availability_by_system(rows: DataFrame) -> DataFrame:
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rows.groupBy("system_url").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("has_status")).alias("n_with_status"),
        total("capacity").alias("total_capacity"),
        total("num_bikes_available").alias("total_bikes"),
        total("num_ebikes_available").alias("total_ebikes"),
        total("num_docks_available").alias("total_docks"),
        F.count_if(F.col("num_bikes_available") == 0).alias("n_empty"),
        F.count_if(F.col("num_docks_available") == 0).alias("n_full"),
        F.count_if(~F.col("is_renting")).alias("n_not_renting"),
    )


def capacity_inconsistency(mart: DataFrame) -> DataFrame:
    bikes, docks, ebikes, cap = (F.col(c) for c in (
        "num_bikes_available", "num_docks_available", "num_ebikes_available", "capacity"))
    reason = (
        F.when((bikes < 0) | (docks < 0), "negative")
        .when(cap.isNotNull() & bikes.isNotNull() & docks.isNotNull() & (bikes + docks > cap), "over_capacity")
        .when(ebikes > bikes, "ebikes_exceed_bikes")
    )
    out = mart.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(
        "system_url", "station_id", "capacity", "num_bikes_available", "num_ebikes_available",
        "num_docks_available", "reason",
    )


def unlisted_status_stations(latest: DataFrame, stg_information: DataFrame) -> DataFrame:
    listed = stg_information.select(system_url().alias("system_url"), "station_id")
    out = latest.join(listed, STATION, "left_anti")
    return out.select("system_url", "station_id", "loaded_at", "num_bikes_available")


def region_summary(rows: DataFrame) -> DataFrame:
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rows.groupBy("system_url", "region_id").agg(
        F.count(F.lit(1)).alias("n_stations"),
        total("capacity").alias("total_capacity"),
        total("num_bikes_available").alias("total_bikes"),
        total("num_docks_available").alias("total_docks"),
    )


def stale_station_reports(latest: DataFrame, max_age_s: int = 3600) -> DataFrame:
    staleness = seconds_between("last_reported_at", "loaded_at")
    out = latest.withColumn("staleness_s", staleness)
    out = out.where(F.col("last_reported_at").isNull() | (F.col("staleness_s") > max_age_s))
    return out.select("system_url", "station_id", "loaded_at", "last_reported_at", "staleness_s")


def status_history_dedup(stg_status: DataFrame) -> DataFrame:
    rows = reports(stg_status)
    return rows.groupBy(
        *STATION, "last_reported_at", "num_bikes_available", "num_ebikes_available",
        "num_docks_available", "is_renting", "is_returning",
    ).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_stations(stg_status: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate (1 % relative standard deviation) per system and day."""
    rows = reports(stg_status)
    return rows.groupBy("system_url", to_day("logical_date").alias("day")).agg(
        F.approx_count_distinct("station_id", rsd=0.01).cast("bigint").alias("approx_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_bike_quantiles(stg_status: DataFrame) -> DataFrame:
    """Greenwald-Khanna quantile sketch with rank error below 1/10000 of the rows."""
    rows = stg_status.where(F.col("num_bikes_available").isNotNull()).withColumn("system_url", system_url())
    q = F.percentile_approx("num_bikes_available", [0.1, 0.5, 0.9], 10000)
    out = rows.groupBy("system_url").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select(
        "system_url", "n_rows",
        F.col("q")[0].cast("bigint").alias("p10"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p90"),
    )


def frozen_stations(stg_status: DataFrame, min_seconds: int = 86400) -> DataFrame:
    """Runs of identical consecutive reports lasting at least ``min_seconds``."""
    kept = kept_reports(stg_status, "num_bikes_available")
    w = Window.partitionBy(*STATION).orderBy("loaded_at")
    state = ["num_bikes_available", "num_docks_available", "last_reported_at"]
    changed = F.lit(False)
    for c in state:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("loaded_at").over(w).isNull()
    flagged = kept.withColumn("_new", F.when(first | changed, 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy(*STATION, "_run").agg(
        F.min("loaded_at").alias("started_at"),
        F.max("loaded_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_loads"),
        F.first("num_bikes_available").alias("num_bikes_available"),
        F.first("last_reported_at").alias("last_reported_at"),
    )
    long_runs = grouped.where(seconds_between("started_at", "ended_at") >= min_seconds)
    return long_runs.select(
        "system_url", "station_id", "started_at", "ended_at", "n_loads", "num_bikes_available", "last_reported_at"
    )


def station_outage_intervals(stg_status: DataFrame) -> DataFrame:
    """Maximal runs of load times at which every report of a station had renting off."""
    rows = reports(stg_status, "is_renting").select(*STATION, "loaded_at", "is_renting")
    points = dealt(rows, *STATION).groupBy(*STATION, "loaded_at").agg(
        F.bool_and(~F.col("is_renting")).alias("out")
    )
    w = Window.partitionBy(*STATION).orderBy("loaded_at")
    points = points.withColumn("_next", F.lead("loaded_at").over(w))
    first = F.lag("loaded_at").over(w).isNull()
    starts = F.when(first | (F.col("out") != F.lag("out").over(w)), 1).otherwise(0)
    runs = points.withColumn("_run", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    outs = runs.where("out").groupBy(*STATION, "_run").agg(
        F.min("loaded_at").alias("started_at"),
        F.max_by("_next", "loaded_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    return outs.select("system_url", "station_id", "started_at", "ended_at", "n_loads")


def daily_pieces(kept: DataFrame) -> DataFrame:
    """Each kept report holds from its ``loaded_at`` until the station's next one;
    the held intervals are cut at UTC midnights into ``(day, _us)`` pieces."""
    w = Window.partitionBy(*STATION).orderBy("loaded_at")
    held = kept.withColumn("_until", F.lead("loaded_at").over(w)).where(F.col("_until").isNotNull())
    days = held.withColumn("day", F.explode(F.sequence(to_day("loaded_at"), to_day("_until"))))
    midnight = F.col("day").cast("timestamp_ntz")
    start = F.greatest(F.col("loaded_at"), midnight)
    end = F.least(F.col("_until"), add_seconds(midnight, 86400))
    return days.withColumn("_us", micros_between(start, end)).where(F.col("_us") > 0)


def station_uptime_daily(stg_status: DataFrame) -> DataFrame:
    """Time-weighted share of each UTC day a station was renting, from kept reports."""
    pieces = daily_pieces(kept_reports(stg_status, "num_bikes_available"))
    us = F.col("_us")
    daily = pieces.groupBy(*STATION, "day").agg(
        F.sum(us).alias("_covered"),
        F.sum(F.when(F.col("is_renting"), us).otherwise(0)).alias("_renting"),
        F.sum(F.when(F.col("is_renting").isNull(), us).otherwise(0)).alias("_unknown"),
    )
    known = F.col("_covered") - F.col("_unknown")
    return daily.select(
        *STATION, "day", (F.col("_covered") / 1e6).alias("covered_s"), (F.col("_renting") / 1e6).alias("renting_s"),
        F.when(known > 0, F.col("_renting") / known).alias("uptime_share"),
    )


def station_time_weighted_daily(stg_status: DataFrame) -> DataFrame:
    """Time-weighted bikes per station and UTC day; each kept report holds until the next."""
    pieces = daily_pieces(kept_reports(stg_status, "num_bikes_available"))
    us = F.col("_us")
    daily = pieces.groupBy(*STATION, "day").agg(
        F.sum(us).alias("_covered"),
        F.sum(us * F.col("num_bikes_available")).alias("_weighted"),
        F.sum(F.when(F.col("num_bikes_available") <= 0, us).otherwise(0)).alias("_empty"),
        F.sum(F.when(F.col("num_docks_available") == 0, us).otherwise(0)).alias("_full"),
    )
    return daily.select(
        *STATION,
        "day",
        (F.col("_covered") / 1e6).alias("covered_s"),
        (F.col("_weighted") / F.col("_covered")).alias("avg_bikes"),
        (F.col("_empty") / 1e6).alias("empty_s"),
        (F.col("_full") / 1e6).alias("full_s"),
    )


def status_forward_fill_grid(status_raw: DataFrame, stg_status: DataFrame, slot_s: int = 900) -> DataFrame:
    """State of every station at every slot of its system, carrying the newest
    report loaded before the slot's end forward.

    A report holds from its own load until the station's next one, so the slots it
    fills follow from the two load times and are expanded in place.
    """
    step_us = F.lit(slot_s * 1_000_000)
    bounds = status_raw.withColumn("system_url", system_url()).groupBy("system_url").agg(
        F.min("logical_date").alias("_first_slot"), F.max("logical_date").alias("_last_slot")
    )
    kept = kept_reports(stg_status, "loaded_at")
    following = F.lead("loaded_at").over(Window.partitionBy(*STATION).orderBy("loaded_at"))
    held = kept.withColumn("_until", following).join(bounds, "system_url")

    def slots_before(ts: str):
        return F.floor(micros_between("_first_slot", ts) / step_us).cast("bigint")

    first = F.greatest(F.lit(0).cast("bigint"), slots_before("loaded_at"))
    last = F.least(slots_before("_last_slot"), slots_before("_until") - 1)
    spans = held.withColumn("_first", first).withColumn("_last", last).where(F.col("_first") <= F.col("_last"))
    filled = spans.withColumn("_k", F.explode(F.sequence("_first", "_last"))).withColumn(
        "slot", F.timestamp_add("MICROSECOND", F.col("_k") * step_us, F.col("_first_slot")))
    return filled.select(
        "system_url",
        "slot",
        "station_id",
        "num_bikes_available",
        "num_docks_available",
        "is_renting",
        F.col("loaded_at").alias("source_loaded_at"),
        seconds_between("last_reported_at", add_seconds("slot", slot_s)).alias("age_s"),
    )


def status_with_station_info_asof(stg_status: DataFrame, status_raw: DataFrame, information_raw: DataFrame) -> DataFrame:
    """Every status report with the name and capacity from the information load
    current at its load time (greatest ``loaded_at`` at or before it).

    Which load is current follows from the load times in the landing tables, so
    payloads are parsed once, for the reports and the stations themselves.
    """
    loads = information_raw.where(F.col("raw_json").isNotNull())
    winners = loads.groupBy("feed_url", "loaded_at").agg(F.max("raw_json").alias("raw_json"))
    winners = winners.withColumn("system_url", system_url())
    stations = information_station_rows(winners).withColumn("system_url", system_url())
    stations = stations.where(F.col("station_id").isNotNull())
    first_element = stations.groupBy("system_url", F.col("loaded_at").alias("info_loaded_at"), "station_id").agg(
        F.min(F.struct("_pos", "station_name", "capacity")).alias("_e")
    ).select("system_url", "info_loaded_at", "station_id", "_e.station_name", "_e.capacity")

    status = stg_status.withColumn("system_url", system_url())
    load_times = status_raw.select(system_url().alias("system_url"), "loaded_at").distinct()
    info_times = loads.select(system_url().alias("system_url"), F.col("loaded_at").alias("info_loaded_at")).distinct()
    matched = asof_latest(load_times, info_times, ["system_url"], "loaded_at", "info_loaded_at", [],
                          ["info_loaded_at"])
    out = status.join(matched, ["system_url", "loaded_at"], "left")
    out = out.join(first_element, ["system_url", "info_loaded_at", "station_id"], "left")
    return out.select(
        "system_url", "station_id", "loaded_at", "num_bikes_available", "info_loaded_at", "station_name", "capacity"
    )


def availability_as_of(status_raw: DataFrame, information_raw: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """The landing rows visible at ``cutoff`` (``loaded_at`` at or before it)."""
    return (
        status_raw.where(F.col("loaded_at") <= moment(cutoff)),
        information_raw.where(F.col("loaded_at") <= moment(cutoff)),
    )


def midpoint_load_time(status_raw: DataFrame):
    """Least ``loaded_at`` plus half the span to the greatest, to the microsecond."""
    span = status_raw.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi"))
    half = F.floor(micros_between("lo", "hi") / 2).cast("bigint")
    return span.select(F.timestamp_add("MICROSECOND", half, F.col("lo")).alias("t")).first()["t"]
