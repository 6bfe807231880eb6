"""Feed health: freshness, lateness, gaps, payload volume and payload shape.

These read the landing envelope; payload fields are read only where a question
needs them, and per-row payload measures (element counts, byte sizes, key lists)
are computed inside the row so that no element rows are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import floor_time, ntz_to_epoch_micros, seconds_between, system_url, to_day
from feedyard.functions.json_text import element_fields_of_any_size
from feedyard.functions.payload import (
    INFORMATION_ELEMENT_FIELDS,
    INFORMATION_PAYLOAD_TEXT,
    STATUS_ELEMENT_FIELDS,
    STATUS_PAYLOAD,
    STATUS_PAYLOAD_TEXT,
    WEATHER_PAYLOAD_TEXT,
    as_epoch_ntz,
    parse,
)
from feedyard.plans.staging import elements
from feedyard.plans.weather import missing_slots
from feedyard.sources.landing import FEED_INTERVAL_S, feed_interval


def stale_feeds(landing: DataFrame) -> DataFrame:
    """Feed URLs whose newest load lags the newest load of their table by over
    twice the feed interval (or that never loaded)."""
    per_url = landing.groupBy("feed", "feed_url").agg(F.max("loaded_at").alias("last_loaded_at"))
    table_max = F.max("last_loaded_at").over(Window.partitionBy("feed"))
    out = per_url.withColumn("_table_max", table_max)
    lag = F.when(F.col("last_loaded_at").isNotNull(), seconds_between("last_loaded_at", "_table_max"))
    out = out.withColumn("lag_s", lag)
    stale = F.col("last_loaded_at").isNull() | (F.col("lag_s") > 2 * feed_interval())
    return out.select("feed", "feed_url", "last_loaded_at", "lag_s", stale.alias("is_stale"))


def late_loads(landing: DataFrame) -> DataFrame:
    rows = landing.where(F.col("logical_date").isNotNull() & F.col("loaded_at").isNotNull())
    rows = rows.withColumn("delay_s", seconds_between("logical_date", "loaded_at"))
    return rows.where(F.col("delay_s") > feed_interval()).select(
        "feed", "feed_url", "logical_date", "loaded_at", "delay_s"
    )


def feed_health_daily(landing: DataFrame) -> DataFrame:
    """Per feed URL and UTC day of the slot: loads, late loads, empty payloads and
    the worst delay, a one-table view of feed health for dashboards."""
    delay = seconds_between("logical_date", "loaded_at")
    rows = landing.withColumn("_delay", delay)
    return rows.groupBy("feed", "feed_url", to_day("logical_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_if(F.col("_delay") > feed_interval()).alias("n_late"),
        F.count_if(F.col("raw_json").isNull()).alias("n_null_payloads"),
        F.max("_delay").alias("max_delay_s"),
    )


def load_latency_percentiles(landing: DataFrame) -> DataFrame:
    """Exact count and maximum, and sketch-based percentiles of the load delay."""
    rows = landing.where(F.col("logical_date").isNotNull() & F.col("loaded_at").isNotNull())
    delay = seconds_between("logical_date", "loaded_at")
    out = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.max(delay).alias("max_s"),
    )
    return out.select(
        "feed", "n_rows", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"), "max_s",
    )


def missing_information_loads(information_raw: DataFrame) -> DataFrame:
    """UTC days between a system's first and last information load without any load."""
    days = information_raw.select("feed_url", to_day("logical_date").alias("day")).where(F.col("day").isNotNull())
    bounds = days.groupBy("feed_url").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    expected = bounds.select("feed_url", F.explode(F.sequence("_lo", "_hi")).alias("missing_day"))
    present = days.select("feed_url", F.col("day").alias("missing_day")).distinct()
    return expected.join(present, ["feed_url", "missing_day"], "left_anti")


def missing_status_loads(status_raw: DataFrame) -> DataFrame:
    rows = status_raw.where(F.col("logical_date").isNotNull())
    return missing_slots(rows, "feed_url", "logical_date", FEED_INTERVAL_S["station_status"])


def payload_size_stats(landing: DataFrame) -> DataFrame:
    size = F.octet_length("raw_json")
    return landing.groupBy("feed", "feed_url", to_day("logical_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("raw_json").isNull()).alias("n_null"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
    )


def schema_drift(landing: DataFrame) -> DataFrame:
    keys = F.array_distinct(F.json_object_keys("raw_json"))
    rows = landing.where(F.col("raw_json").isNotNull()).select("feed", "loaded_at", F.explode(keys).alias("field_name"))
    return rows.groupBy("feed", "field_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


WEATHER_FIELDS = (
    ("dt", ("dt",)), ("name", ("name",)), ("weather[0].main", ("weather", 0, "main")),
    ("weather[0].description", ("weather", 0, "description")), ("main.temp", ("main", "temp")),
    ("main.feels_like", ("main", "feels_like")), ("main.temp_min", ("main", "temp_min")),
    ("main.temp_max", ("main", "temp_max")), ("main.humidity", ("main", "humidity")),
    ("main.pressure", ("main", "pressure")), ("wind.speed", ("wind", "speed")), ("wind.deg", ("wind", "deg")),
    ("clouds.all", ("clouds", "all")), ("visibility", ("visibility",)),
)


def _path(root, parts):
    c = root
    for part in parts:
        c = F.get(c, part) if isinstance(part, int) else c.getField(part)
    return c


def _null_rates(rows: DataFrame, feed: str, fields: list[tuple[str, object]]) -> DataFrame:
    counts = rows.agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(col.isNull()).alias(f"m{i}") for i, (_, col) in enumerate(fields)],
    )
    stack = ", ".join(f"'{name}', m{i}" for i, (name, _) in enumerate(fields))
    out = counts.selectExpr("n_total", f"stack({len(fields)}, {stack}) as (field, n_missing)")
    return out.select(
        F.lit(feed).alias("feed"), "field", F.col("n_total").cast("bigint").alias("n_total"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.when(F.col("n_total") > 0, F.col("n_missing") / F.col("n_total")).alias("missing_share"),
    )


def field_null_rates(weather_raw: DataFrame, status_raw: DataFrame, information_raw: DataFrame) -> DataFrame:
    w = weather_raw.where(F.col("raw_json").isNotNull()).select(parse("raw_json", WEATHER_PAYLOAD_TEXT).alias("p"))
    weather = _null_rates(w, "weather", [(n, _path(F.col("p"), parts)) for n, parts in WEATHER_FIELDS])
    parts = [weather]
    for feed, raw, schema, fields in (
        ("station_status", status_raw, STATUS_PAYLOAD_TEXT, STATUS_ELEMENT_FIELDS),
        ("station_information", information_raw, INFORMATION_PAYLOAD_TEXT, INFORMATION_ELEMENT_FIELDS),
    ):
        generator, present = elements(parse("raw_json", schema).getField("data").getField("stations"))
        rows = raw.select(generator).where(present)
        parts.append(_null_rates(rows, feed, [(f, F.col("e").getField(f)) for f in fields]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _json_type(value) -> object:
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
        .when(t.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "decimal")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise(F.lower(t))
    )


def station_field_types(landing: DataFrame) -> DataFrame:
    """How each station element field is typed in the JSON, per feed.

    Payloads beyond the limits of Spark's parser are read by a reader without limits,
    which returns one count per field and type instead of the elements.
    """
    parsed = landing.select("feed", "raw_json", F.try_parse_json("raw_json").alias("v"))
    refused = F.when(F.col("v").isNull(), F.col("raw_json"))
    parsed = parsed.select("feed", "v", element_fields_of_any_size(refused, "data", "stations").alias("counted"))
    fields = F.flatten(F.transform(
        F.try_variant_get("v", "$.data.stations", "array<variant>"),
        lambda e: F.coalesce(F.map_entries(F.try_variant_get(e, "$", "map<string,variant>")), F.array())))
    typed = F.transform(fields, lambda f: F.struct(
        f["key"].alias("field_name"), _json_type(f["value"]).alias("json_type"), F.lit(1).cast("long").alias("n")))
    rows = parsed.select("feed", F.explode(F.coalesce(typed, "counted")).alias("f"))
    return rows.groupBy("feed", "f.field_name", "f.json_type").agg(F.sum("f.n").alias("n_elements"))


def system_load_summary(status_raw: DataFrame) -> DataFrame:
    n = F.size(parse("raw_json", STATUS_PAYLOAD).getField("data").getField("stations"))
    rows = status_raw.select("feed_url", "logical_date", "raw_json", F.when(n >= 0, n).alias("_n"))
    out = rows.groupBy("feed_url", to_day("logical_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("logical_date").alias("n_slots"),
        F.count_if(F.col("raw_json").isNull()).alias("n_null_payloads"),
        F.count_if(F.col("raw_json").isNotNull() & F.coalesce(F.col("_n") == 0, F.lit(True))).alias("n_empty_loads"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_elements"),
    )
    return out.select(
        "feed_url", "load_date", "n_rows", "n_slots", (F.col("n_rows") - F.col("n_slots")).alias("n_repeat_rows"),
        "n_null_payloads", "n_empty_loads", "n_elements",
    )


def stuck_feed_loads(status_raw: DataFrame, bucket_s: int = 86400) -> DataFrame:
    """Loads whose feed timestamp is not newer than what strictly earlier loads showed.

    The running maximum is split by day: within a day it is a window partitioned
    by feed URL and day; the maximum of all earlier days comes from a summary with
    one row per feed URL and day. No task ever orders a whole feed's history.
    """
    updated = parse("raw_json", STATUS_PAYLOAD).getField("last_updated")
    rows = status_raw.where(F.col("raw_json").isNotNull()).withColumn("feed_last_updated_at", as_epoch_ntz(updated))
    rows = rows.where(F.col("feed_last_updated_at").isNotNull()).select(
        "feed_url", "logical_date", "loaded_at", "feed_last_updated_at",
        floor_time("loaded_at", bucket_s).alias("_day"), ntz_to_epoch_micros("loaded_at").alias("_t"),
    )
    daily = rows.groupBy("feed_url", "_day").agg(F.max("feed_last_updated_at").alias("_day_max"))
    before = Window.partitionBy("feed_url").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select("feed_url", "_day", F.max("_day_max").over(before).alias("_carried"))
    earlier = Window.partitionBy("feed_url", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max("feed_last_updated_at").over(earlier))
    rows = rows.join(carried, ["feed_url", "_day"], "left")
    prior = F.greatest("_within", "_carried")
    stuck = rows.withColumn("prior_max_updated_at", prior).where(
        F.col("prior_max_updated_at").isNotNull() & (F.col("feed_last_updated_at") <= F.col("prior_max_updated_at"))
    )
    return stuck.select("feed_url", "logical_date", "loaded_at", "feed_last_updated_at", "prior_max_updated_at")


def system_catalog(status_raw: DataFrame, information_raw: DataFrame, stg_status: DataFrame,
                   stg_information: DataFrame) -> DataFrame:
    status = status_raw.groupBy(system_url().alias("system_url")).agg(
        F.min("feed_url").alias("status_url"), F.count(F.lit(1)).alias("n_status_loads"),
        F.min("loaded_at").alias("_s_first"), F.max("loaded_at").alias("_s_last"),
    )
    info = information_raw.groupBy(system_url().alias("system_url")).agg(
        F.min("feed_url").alias("information_url"), F.count(F.lit(1)).alias("n_information_loads"),
        F.min("loaded_at").alias("_i_first"), F.max("loaded_at").alias("_i_last"),
    )
    listed = stg_information.where(F.col("station_id").isNotNull()).groupBy(
        system_url().alias("system_url")).agg(F.count(F.lit(1)).alias("n_listed"))
    reporting = stg_status.where(F.col("station_id").isNotNull()).groupBy(
        system_url().alias("system_url")).agg(F.countDistinct("station_id").alias("n_reporting"))
    out = status.join(info, "system_url", "full").join(listed, "system_url", "left").join(
        reporting, "system_url", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "system_url", "status_url", "information_url",
        F.coalesce("n_status_loads", zero).alias("n_status_loads"),
        F.coalesce("n_information_loads", zero).alias("n_information_loads"),
        F.least("_s_first", "_i_first").alias("first_loaded_at"),
        F.greatest("_s_last", "_i_last").alias("last_loaded_at"),
        F.coalesce("n_listed", zero).alias("n_listed"),
        F.coalesce("n_reporting", zero).alias("n_reporting"),
    )


def landing_compaction(landing: DataFrame) -> DataFrame:
    """Distinct landing rows per table with their copy counts (NULLs equal)."""
    return landing.groupBy("feed", "logical_date", "loaded_at", "feed_url", "raw_json").agg(
        F.count(F.lit(1)).alias("n_copies")
    )
