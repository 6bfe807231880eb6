"""Station information views: newest loads, catalog history, changes, geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import system_url
from feedyard.functions.payload import INFORMATION_PAYLOAD, as_epoch_ntz, parse
from feedyard.functions.text import name_key
from feedyard.operators.geo import nearest
from feedyard.operators.relational import asof_latest
from feedyard.plans.staging import STG_INFORMATION_COLUMNS, information_station_rows, newest_loads


def latest_information_load(information_raw: DataFrame) -> DataFrame:
    """The newest information load of every system with its station count."""
    newest = newest_loads(information_raw)
    p = parse("raw_json", INFORMATION_PAYLOAD)
    stations = p.getField("data").getField("stations")
    return newest.select(
        "feed_url",
        "logical_date",
        "loaded_at",
        as_epoch_ntz(p.getField("last_updated")).alias("feed_last_updated_at"),
        F.coalesce(F.size(stations).cast("bigint"), F.lit(0).cast("bigint")).alias("n_stations"),
    ).select(
        "feed_url", "logical_date", "loaded_at", "feed_last_updated_at",
        F.when(F.col("n_stations") < 0, 0).otherwise(F.col("n_stations")).cast("bigint").alias("n_stations"),
    )


ATTRIBUTES = ("station_name", "short_name", "latitude", "longitude", "capacity", "region_id")


def ordered_loads(information_raw: DataFrame) -> DataFrame:
    """Distinct non-NULL information loads of each system numbered by
    ``(loaded_at, raw_json)``; equal rows count once.

    Adds ``seq`` (1 = oldest), ``next_loaded_at`` and ``is_newest``. Payloads are only
    compared among loads of one moment; a system's whole history is numbered without them.
    """
    moment = ["system_url", "loaded_at"]
    loads = information_raw.where(F.col("raw_json").isNotNull()).select(system_url().alias("system_url"), "loaded_at", "raw_json")
    loads = loads.repartition(*moment).distinct().withColumn("_place", F.row_number().over(Window.partitionBy(*moment).orderBy("raw_json")))
    order = Window.partitionBy("system_url").orderBy("loaded_at", "_place")
    index = loads.select(*moment, "_place").withColumn("seq", F.row_number().over(order)).withColumn(
        "next_loaded_at", F.lead("loaded_at").over(order)).withColumn("is_newest", F.lead("_place").over(order).isNull())
    return loads.join(index, [*moment, "_place"]).drop("_place")


def first_elements(loads: DataFrame) -> DataFrame:
    """The first element per station id of every load (elements without id skipped)."""
    keep = ("system_url", "seq", "loaded_at", "next_loaded_at", "is_newest")
    rows = information_station_rows(loads, *keep).where(F.col("station_id").isNotNull())
    first = rows.groupBy(*keep, "station_id").agg(F.min(F.struct("_pos", *ATTRIBUTES)).alias("_e"))
    return first.select(
        "system_url", "station_id", "loaded_at", "seq", "next_loaded_at", "is_newest",
        *[F.col(f"_e.{a}").alias(a) for a in ATTRIBUTES],
    )


def station_information_scd2(information_raw: DataFrame) -> DataFrame:
    """One row per maximal run of consecutive loads listing a station unchanged."""
    loads = ordered_loads(information_raw)
    listed = first_elements(loads)
    w = Window.partitionBy("system_url", "station_id").orderBy("seq")
    changed = F.lag("seq").over(w).isNull() | (F.lag("seq").over(w) != F.col("seq") - 1)
    for a in ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    runs = listed.withColumn("_new", F.when(changed, 1).otherwise(0))
    runs = runs.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("system_url", "station_id", "_version").agg(
        F.min(F.struct("seq", "loaded_at", *ATTRIBUTES)).alias("_first"),
        F.max(F.struct("seq", "next_loaded_at")).alias("_last"),
    )
    return versions.select(
        "system_url", "station_id", *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES],
        F.col("_first.loaded_at").alias("valid_from"),
        F.col("_last.next_loaded_at").alias("valid_to"),
        F.col("_last.next_loaded_at").isNull().alias("is_current"),
    )


def station_adds_and_removals(information_raw: DataFrame) -> DataFrame:
    """Stations that a load lists and the one before it doesn't, or the other way round.

    A removal happens at the load after the last one that lists the station.
    """
    listed = first_elements(ordered_loads(information_raw))
    w = Window.partitionBy("system_url", "station_id").orderBy("seq")
    added = (F.col("seq") > 1) & ~F.lag("seq").over(w).eqNullSafe(F.col("seq") - 1)
    removed = ~F.col("is_newest") & ~F.lead("seq").over(w).eqNullSafe(F.col("seq") + 1)
    marks = listed.select("system_url", "station_id", F.array_compact(F.array(
        F.when(added, F.struct("loaded_at", F.lit("added").alias("change"))),
        F.when(removed, F.struct(F.col("next_loaded_at").alias("loaded_at"), F.lit("removed").alias("change"))))).alias("_changes"))
    return marks.select("system_url", "station_id", F.explode("_changes").alias("_c")).select(
        "system_url", "_c.loaded_at", "station_id", "_c.change")


def station_catalog(information_raw: DataFrame) -> DataFrame:
    """Catalog state after merging the given loads in ``(loaded_at, raw_json)`` order."""
    loads = ordered_loads(information_raw)
    listed = first_elements(loads)
    best = F.max(F.struct("seq", "is_newest", *ATTRIBUTES)).alias("_b")
    cat = listed.groupBy("system_url", "station_id").agg(
        best, F.min("loaded_at").alias("first_seen_at"), F.max("loaded_at").alias("last_seen_at")
    )
    return cat.select(
        "system_url", "station_id", *[F.col(f"_b.{a}").alias(a) for a in ATTRIBUTES],
        "first_seen_at", "last_seen_at", F.col("_b.is_newest").alias("is_active"),
    )


def station_name_duplicates(stg_information: DataFrame) -> DataFrame:
    rows = stg_information.where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
    keyed = rows.select(system_url().alias("system_url"), "station_id", name_key("station_name").alias("name_key"))
    grouped = keyed.groupBy("system_url", "name_key").agg(F.countDistinct("station_id").alias("n_stations"))
    return grouped.where(F.col("n_stations") >= 2)


def first_listed(information_raw: DataFrame) -> DataFrame:
    """The stations of each system's newest load; of a station listed repeatedly, its first element."""
    rows = information_station_rows(newest_loads(information_raw)).where(F.col("station_id").isNotNull())
    first = rows.groupBy(system_url().alias("_system"), "station_id").agg(F.min(F.struct("_pos", *rows.columns)).alias("_e"))
    return first.select(*(F.col(f"_e.{c}").alias(c) for c in STG_INFORMATION_COLUMNS))


def located_stations(information_raw: DataFrame) -> DataFrame:
    """``system_url, id, lat, lon`` of every station that its system's newest load lists with a position."""
    rows = information_station_rows(newest_loads(information_raw))
    rows = rows.where(F.col("station_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = rows.groupBy(system_url().alias("system_url"), "station_id").agg(F.min(F.struct("_pos", "latitude", "longitude")).alias("_e"))
    return first.select("system_url", F.col("station_id").alias("id"), F.col("_e.latitude").alias("lat"), F.col("_e.longitude").alias("lon"))


def nearest_stations(information_raw: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other listed stations of each station's system, by
    great-circle distance, from each system's newest information load."""
    first = located_stations(information_raw)
    found = nearest(first, first, ["system_url"], k, exclude_self=True)
    return found.select(
        "system_url", F.col("id").alias("station_id"), F.col("neighbor_rank").cast("int").alias("neighbor_rank"),
        "neighbor_id", "distance_m",
    )


def station_availability_history(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Hourly availability of every station next to the attributes of the
    catalog version valid at the start of that hour.

    An as-of join per station finds the version with the greatest ``valid_from``
    at or before the hour; its attributes apply while the hour is before its
    ``valid_to``. Hours outside every version (the station was unlisted) keep
    NULL attributes.
    """
    versions = history.select("system_url", "station_id", "valid_from", "valid_to", "station_name", "capacity")
    matched = asof_latest(hourly, versions, ["system_url", "station_id"], "hour", "valid_from", [],
                          ["valid_to", "station_name", "capacity"], bucket_seconds=None)
    valid = F.col("valid_to").isNull() | (F.col("hour") < F.col("valid_to"))
    return matched.select(
        "system_url", "station_id", "hour", "n_rows", "avg_bikes",
        F.when(valid, F.col("station_name")).alias("station_name"),
        F.when(valid, F.col("capacity")).alias("capacity"),
    )
