"""Staging models: type and flatten the raw landing payloads.

* :func:`stg_weather` - one typed observation row per weather load.
* :func:`stg_station_status` - one row per station element of every status load.
* :func:`stg_station_information` - one row per station of each system's newest
  information load.

None of them shuffles except the newest-load selection, which first reduces the
information table to one ``(feed_url, loaded_at)`` per system and only then
touches the payloads, so older payloads are never moved or parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.payload import (
    INFORMATION_PAYLOAD,
    STATUS_PAYLOAD,
    WEATHER_PAYLOAD,
    as_bigint,
    as_double,
    as_epoch_ntz,
    as_flag,
    parse,
)

STG_WEATHER_COLUMNS = (
    "logical_date", "loaded_at", "feed_url", "observed_at", "city_name", "weather_main",
    "weather_description", "temp_c", "feels_like_c", "temp_min_c", "temp_max_c", "humidity_pct",
    "pressure_hpa", "wind_speed_ms", "wind_deg", "cloudiness_pct", "visibility_m",
)
STG_STATUS_COLUMNS = (
    "logical_date", "loaded_at", "feed_url", "feed_last_updated_at", "station_id",
    "num_bikes_available", "num_ebikes_available", "num_docks_available", "is_renting",
    "is_returning", "last_reported_at",
)
STG_INFORMATION_COLUMNS = (
    "feed_last_updated_at", "loaded_at", "feed_url", "station_id", "station_name", "short_name",
    "latitude", "longitude", "capacity", "region_id",
)


def stg_weather(weather_raw: DataFrame) -> DataFrame:
    """Type every weather load into one flat observation row (repeats kept)."""
    parsed = weather_raw.select(
        "logical_date", "loaded_at", "feed_url", parse("raw_json", WEATHER_PAYLOAD).alias("_payload"))
    p = F.col("_payload")
    first = F.get(p.getField("weather"), 0)
    main = p.getField("main")
    return parsed.select(
        "logical_date",
        "loaded_at",
        "feed_url",
        as_epoch_ntz(p.getField("dt")).alias("observed_at"),
        p.getField("name").alias("city_name"),
        first.getField("main").alias("weather_main"),
        first.getField("description").alias("weather_description"),
        as_double(main.getField("temp")).alias("temp_c"),
        as_double(main.getField("feels_like")).alias("feels_like_c"),
        as_double(main.getField("temp_min")).alias("temp_min_c"),
        as_double(main.getField("temp_max")).alias("temp_max_c"),
        as_bigint(main.getField("humidity")).alias("humidity_pct"),
        as_bigint(main.getField("pressure")).alias("pressure_hpa"),
        as_double(p.getField("wind").getField("speed")).alias("wind_speed_ms"),
        as_bigint(p.getField("wind").getField("deg")).alias("wind_deg"),
        as_bigint(p.getField("clouds").getField("all")).alias("cloudiness_pct"),
        as_bigint(p.getField("visibility")).alias("visibility_m"),
    )


def elements(array: Column) -> tuple[Column, str]:
    """Generator of ``(_pos, e)`` per array element plus the filter that drops the
    placeholder row of a NULL or empty array.

    ``posexplode_outer`` is used instead of ``explode`` because the optimizer
    derives a ``size(array) > 0`` filter for ``explode`` that would parse every
    payload a second time.
    """
    return F.posexplode_outer(array).alias("_pos", "e"), "_pos IS NOT NULL"


def status_elements(status_raw: DataFrame, *keep: str) -> DataFrame:
    """One row per ``data.stations`` element (``e``) with the payload's ``last_updated``."""
    return _flatten(status_raw, STATUS_PAYLOAD, keep)


def _flatten(raw: DataFrame, schema, keep: tuple[str, ...]) -> DataFrame:
    """Parse each payload once and emit one row per ``data.stations`` element.

    ``last_updated`` and the array are split off the parsed struct before the
    generator, so element rows carry only their own element, never a copy of
    the whole parsed payload.
    """
    p = parse("raw_json", schema)
    parts = raw.select(*keep, p.alias("_p")).select(
        *keep, F.col("_p.last_updated").alias("_last_updated"), F.col("_p.data.stations").alias("_stations")
    )
    generator, present = elements(F.col("_stations"))
    return parts.select(*keep, "_last_updated", generator).where(present)


def stg_station_status(status_raw: DataFrame) -> DataFrame:
    """Flatten every status load into one row per reported station element."""
    elements = status_elements(status_raw, "logical_date", "loaded_at", "feed_url")
    e = F.col("e")
    return elements.select(
        "logical_date",
        "loaded_at",
        "feed_url",
        as_epoch_ntz(F.col("_last_updated")).alias("feed_last_updated_at"),
        e.getField("station_id").alias("station_id"),
        as_bigint(e.getField("num_bikes_available")).alias("num_bikes_available"),
        as_bigint(e.getField("num_ebikes_available")).alias("num_ebikes_available"),
        as_bigint(e.getField("num_docks_available")).alias("num_docks_available"),
        as_flag(e.getField("is_renting")).alias("is_renting"),
        as_flag(e.getField("is_returning")).alias("is_returning"),
        as_epoch_ntz(e.getField("last_reported")).alias("last_reported_at"),
    )


def newest_loads(information_raw: DataFrame) -> DataFrame:
    """The newest row (greatest ``loaded_at``) of every ``feed_url``.

    The newest ``loaded_at`` per feed is found from the two small columns alone;
    only the matching rows are then read in full. Among rows tied on
    ``loaded_at`` the greatest payload text is kept, so the pick is repeatable.
    """
    newest = information_raw.groupBy("feed_url").agg(F.max("loaded_at").alias("loaded_at"))
    tied = information_raw.join(newest, ["feed_url", "loaded_at"], "left_semi")
    best = F.max(F.struct(F.col("raw_json").isNotNull(), "raw_json", "logical_date")).alias("_b")
    return tied.groupBy("feed_url", "loaded_at").agg(best).select(
        F.col("_b.logical_date").alias("logical_date"),
        "loaded_at",
        "feed_url",
        F.col("_b.raw_json").alias("raw_json"),
    )


def information_station_rows(information_raw: DataFrame, *keep: str) -> DataFrame:
    """Typed station rows of the given information loads, with ``_pos`` the element order.

    Only the small ``keep`` columns (default ``loaded_at, feed_url``) are repeated
    on each element row; the payload text itself is never copied per element.
    """
    keep = keep or ("loaded_at", "feed_url")
    rows = _flatten(information_raw, INFORMATION_PAYLOAD, keep)
    e = F.col("e")
    return rows.select(
        as_epoch_ntz(F.col("_last_updated")).alias("feed_last_updated_at"),
        *keep,
        e.getField("station_id").alias("station_id"),
        e.getField("name").alias("station_name"),
        e.getField("short_name").alias("short_name"),
        as_double(e.getField("lat")).alias("latitude"),
        as_double(e.getField("lon")).alias("longitude"),
        as_bigint(e.getField("capacity")).alias("capacity"),
        e.getField("region_id").alias("region_id"),
        "_pos",
    )


def stg_station_information(information_raw: DataFrame) -> DataFrame:
    """Flatten the newest information load of each system into one row per station."""
    return information_station_rows(newest_loads(information_raw)).select(*STG_INFORMATION_COLUMNS)