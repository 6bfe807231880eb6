"""Weather analytics per location, and the bridge between bike systems and weather.

A weather location is the ``feed_url`` of its loads (its ``lat``/``lon`` query
parameters place it); the reported city name is not used as a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import floor_time, micros_between, ntz_to_epoch_micros, system_url, to_day, url_query_param
from feedyard.functions.payload import STATUS_PAYLOAD, as_bigint, parse
from feedyard.functions.text import name_key
from feedyard.operators.geo import nearest
from feedyard.operators.relational import asof_latest, expand_range
from feedyard.plans import marts

WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def weather_daily_by_city(stg_weather: DataFrame) -> DataFrame:
    daily = marts.finish_weather_daily(marts.weather_daily_partials(stg_weather, "feed_url"), "feed_url")
    return daily


def weather_gaps(weather_raw: DataFrame, slot_s: int = 3600) -> DataFrame:
    """Hourly slots between a location's first and last load that have no load."""
    rows = weather_raw.where(F.col("logical_date").isNotNull())
    return missing_slots(rows, "feed_url", "logical_date", slot_s)


def missing_slots(rows: DataFrame, key: str, time: str, slot_s: int, chunk_s: int = 86400) -> DataFrame:
    """Every ``slot_s`` step from each key's least to greatest ``time`` that no row
    hits exactly.

    Expected slots are expanded in spans of ``chunk_s`` spread across tasks, so
    no single row or task expands a key's whole history; they are anti-joined
    with the distinct observed times.
    """
    step_us = slot_s * 1_000_000
    bounds = rows.groupBy(key).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    n = F.floor(micros_between("_lo", "_hi") / F.lit(step_us)).cast("bigint")
    slots = expand_range(bounds, F.lit(0).cast("bigint"), n, [key], max(1, chunk_s // slot_s))
    expected = slots.select(
        key, F.timestamp_add("MICROSECOND", F.col("_k") * F.lit(step_us), F.col("_lo")).alias("missing_slot")
    )
    present = rows.select(key, F.col(time).alias("missing_slot")).distinct()
    return expected.join(present, [key, "missing_slot"], "left_anti")


def weather_repeated_observations(stg_weather: DataFrame) -> DataFrame:
    rows = stg_weather.where(F.col("observed_at").isNotNull())
    grouped = rows.groupBy("feed_url", "observed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.countDistinct("logical_date").alias("n_logical_dates"),
    )
    return grouped.where(F.col("n_rows") > 1)


def weather_extremes_by_city(daily: DataFrame, top: int = 3) -> DataFrame:
    days = daily.where(F.col("weather_date").isNotNull())
    hot = days.where(F.col("max_temp_c").isNotNull()).select(
        "feed_url", F.lit("hottest").alias("kind"), "weather_date", F.col("max_temp_c").alias("value_c"),
        (-F.col("max_temp_c")).alias("_sort"),
    )
    cold = days.where(F.col("min_temp_c").isNotNull()).select(
        "feed_url", F.lit("coldest").alias("kind"), "weather_date", F.col("min_temp_c").alias("value_c"),
        F.col("min_temp_c").alias("_sort"),
    )
    w = Window.partitionBy("feed_url", "kind").orderBy("_sort", "weather_date")
    ranked = hot.unionByName(cold).withColumn("extreme_rank", F.row_number().over(w))
    return ranked.where(F.col("extreme_rank") <= top).select(
        "feed_url", "kind", "extreme_rank", "weather_date", "value_c"
    )


def weather_condition_counts(stg_weather: DataFrame) -> DataFrame:
    rows = stg_weather.select(
        to_day("observed_at").alias("weather_date"), name_key("weather_description").alias("condition")
    )
    return rows.groupBy("weather_date", "condition").agg(F.count(F.lit(1)).alias("n_rows"))


def weather_observations_dedup(stg_weather: DataFrame) -> DataFrame:
    rows = stg_weather.where(F.col("observed_at").isNotNull())
    values = ["loaded_at", "temp_c", "temp_min_c", "temp_max_c", "humidity_pct", "pressure_hpa",
              "wind_speed_ms", "weather_main"]
    best = F.max(F.struct(F.col("loaded_at").alias("_o0"), F.col("logical_date").alias("_o1"),
                          *[F.col(v) for v in values])).alias("_b")
    grouped = rows.groupBy("feed_url", "observed_at").agg(best, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select("feed_url", "observed_at", *[F.col(f"_b.{v}").alias(v) for v in values], "n_copies")


def weather_locations(weather_raw: DataFrame) -> DataFrame:
    urls = weather_raw.select("feed_url").distinct()
    return urls.select(
        F.col("feed_url").alias("id"),
        url_query_param("feed_url", "lat").alias("lat"),
        url_query_param("feed_url", "lon").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def system_weather_location(stg_information: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Nearest weather location to the centroid of each bike system's stations."""
    rows = stg_information.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    centroids = rows.groupBy(system_url().alias("id")).agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")
    ).withColumn("_g", F.lit(0))
    locations = weather_locations(weather_raw).withColumn("_g", F.lit(0))
    found = nearest(centroids, locations, ["_g"], 1, exclude_self=False)
    return found.select(
        F.col("id").alias("system_url"), F.col("neighbor_id").alias("weather_url"), "distance_m"
    )


def load_bikes(status_raw: DataFrame) -> DataFrame:
    """Per status load: the sum of non-NULL bikes over its elements (0 when empty)
    and the number of elements.

    Summed inside each row with a higher-order function, so no element rows are made.
    """
    stations = parse("raw_json", STATUS_PAYLOAD).getField("data").getField("stations")
    count = F.size(stations)
    bikes = F.aggregate(
        F.coalesce(stations, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.coalesce(as_bigint(e.getField("num_bikes_available")), F.lit(0).cast("bigint")),
    )
    return status_raw.where(F.col("raw_json").isNotNull()).select(
        "logical_date", "loaded_at", "feed_url", system_url().alias("system_url"), bikes.alias("load_bikes"),
        F.when(count > 0, count).otherwise(0).cast("bigint").alias("n_elements"),
    )


def weather_availability_hourly(status_raw: DataFrame, stg_weather: DataFrame, locations: DataFrame) -> DataFrame:
    loads = load_bikes(status_raw).withColumn("hour", floor_time("logical_date", 3600))
    hourly = loads.groupBy("system_url", "hour").agg(
        F.count(F.lit(1)).alias("n_loads"), F.avg("load_bikes").alias("avg_load_bikes")
    )
    weather = stg_weather.groupBy(F.col("feed_url").alias("weather_url"), F.col("logical_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_weather_rows"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("wind_speed_ms").alias("avg_wind_speed_ms"),
    )
    out = hourly.join(locations.select("system_url", "weather_url"), "system_url", "left")
    out = out.join(weather, ["weather_url", "hour"], "left")
    return out.select(
        "system_url", "hour", "n_loads", "avg_load_bikes",
        F.coalesce("n_weather_rows", F.lit(0)).cast("bigint").alias("n_weather_rows"),
        "avg_temp_c", "avg_wind_speed_ms",
    )


def status_asof_weather(status_raw: DataFrame, stg_weather: DataFrame, locations: DataFrame) -> DataFrame:
    loads = load_bikes(status_raw).join(locations.select("system_url", "weather_url"), "system_url", "left")
    loads = loads.select("system_url", "weather_url", F.col("loaded_at").alias("status_loaded_at"), "load_bikes")
    obs = stg_weather.select(F.col("feed_url").alias("weather_url"), "observed_at", "loaded_at", "temp_c",
                             "weather_main")
    matched = asof_latest(loads, obs, ["weather_url"], "status_loaded_at", "observed_at",
                          [F.col("loaded_at")], ["observed_at", "temp_c", "weather_main"])
    return matched.select("system_url", "status_loaded_at", "load_bikes", "observed_at", "temp_c", "weather_main")


def daily_flow_vs_weather(flow: DataFrame, daily_by_city: DataFrame, stg_weather: DataFrame,
                          locations: DataFrame) -> DataFrame:
    daily = flow.groupBy("system_url", to_day("hour").alias("day")).agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
    )
    wet = stg_weather.where(F.col("observed_at").isNotNull()).groupBy(
        F.col("feed_url").alias("weather_url"), to_day("observed_at").alias("day")
    ).agg((F.count_if(F.col("weather_main").isin(*WET_CONDITIONS)) / F.count(F.lit(1))).alias("wet_share"))
    temps = daily_by_city.select(
        F.col("feed_url").alias("weather_url"), F.col("weather_date").alias("day"), "avg_temp_c", "max_temp_c"
    )
    out = daily.join(locations.select("system_url", "weather_url"), "system_url", "left")
    out = out.join(temps, ["weather_url", "day"], "left").join(wet, ["weather_url", "day"], "left")
    return out.select("system_url", "day", "departures", "arrivals", "avg_temp_c", "max_temp_c", "wet_share")


def weather_demand_effect(flow: DataFrame, stg_weather: DataFrame, locations: DataFrame) -> DataFrame:
    """How far each weather condition moves a system's departures from their usual level at that hour of day.

    ``flow`` holds departures per system and hour. An hour's condition is that of the load
    scheduled for it at the system's weather location: of several loads the newest one.
    """
    usual = F.avg("departures").over(Window.partitionBy("system_url", F.hour("hour")))
    hours = flow.select("system_url", "hour", "departures", usual.alias("usual"))
    main = F.col("weather_main")
    # Of equally new loads, the least condition in text order counts and a missing one comes last.
    newest = F.min(F.struct(F.col("loaded_at").isNull(), -ntz_to_epoch_micros("loaded_at"), main.isNull(), main.alias("condition")))
    conditions = stg_weather.groupBy(F.col("feed_url").alias("weather_url"), F.col("logical_date").alias("hour")).agg(
        newest.getField("condition").alias("condition"))
    known = hours.join(locations.select("system_url", "weather_url"), "system_url", "left").join(conditions, ["weather_url", "hour"], "left")
    total = F.sum("usual")
    return known.groupBy("system_url", "condition").agg(
        F.count("*").alias("n_hours"), F.sum("departures").cast("bigint").alias("departures"), total.alias("usual_departures"),
        (F.sum("departures") / F.nullif(total, F.lit(0.0)) - 1).alias("effect"))
