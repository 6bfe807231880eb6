"""The two published marts and the per-station "latest status" they build on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.columns import mean_sum, null_high, rounded_mean, safe_percentage, system_url, to_day
from feedyard.operators.relational import latest_by

MART_WEATHER_DAILY_COLUMNS = (
    "weather_date", "observation_count", "avg_temp_c", "min_temp_c", "max_temp_c",
    "avg_humidity_pct", "avg_wind_speed_ms", "avg_pressure_hpa", "last_loaded_at",
)
MART_WEATHER_DAILY_SCHEMA = (
    "weather_date date, observation_count bigint, avg_temp_c double, min_temp_c double, max_temp_c double, "
    "avg_humidity_pct bigint, avg_wind_speed_ms double, avg_pressure_hpa bigint, last_loaded_at timestamp_ntz"
)
LATEST_STATUS_COLUMNS = (
    "system_url", "station_id", "loaded_at", "feed_last_updated_at", "num_bikes_available",
    "num_ebikes_available", "num_docks_available", "is_renting", "is_returning", "last_reported_at",
)
MART_AVAILABILITY_COLUMNS = (
    "system_url", "station_id", "station_name", "latitude", "longitude", "capacity",
    "num_bikes_available", "num_ebikes_available", "num_docks_available", "is_renting",
    "last_reported_at", "pct_bikes_available",
)


def weather_daily_partials(stg_weather: DataFrame, *group: str) -> DataFrame:
    """Mergeable per-day partial sums of the weather summary.

    Exact sums and counts (rather than means) are kept so that partial results
    from different batches or days can be added and rounded only at the end.
    """
    return stg_weather.groupBy(*group, to_day("observed_at").alias("weather_date")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        mean_sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_n"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        mean_sum("humidity_pct").alias("humidity_sum"),
        F.count("humidity_pct").alias("humidity_n"),
        mean_sum("wind_speed_ms").alias("wind_sum"),
        F.count("wind_speed_ms").alias("wind_n"),
        mean_sum("pressure_hpa").alias("pressure_sum"),
        F.count("pressure_hpa").alias("pressure_n"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(F.col("loaded_at").isNull()).alias("null_loaded_n"),
    )


def finish_weather_daily(partials: DataFrame, *group: str) -> DataFrame:
    """Round the exact partial sums into the published weather summary columns."""
    return partials.select(
        *group,
        "weather_date",
        F.col("observation_count").cast("bigint").alias("observation_count"),
        rounded_mean("temp_sum", "temp_n", 1).alias("avg_temp_c"),
        "min_temp_c",
        "max_temp_c",
        rounded_mean("humidity_sum", "humidity_n", 0).cast("bigint").alias("avg_humidity_pct"),
        rounded_mean("wind_sum", "wind_n", 1).alias("avg_wind_speed_ms"),
        rounded_mean("pressure_sum", "pressure_n", 0).cast("bigint").alias("avg_pressure_hpa"),
        "last_loaded_at",
    )


def mart_weather_daily(stg_weather: DataFrame) -> DataFrame:
    """Summary of all weather observations per UTC day, sorted by day."""
    daily = finish_weather_daily(weather_daily_partials(stg_weather))
    return daily.orderBy(F.asc_nulls_last("weather_date"))


def station_groups(stg_status: DataFrame) -> DataFrame:
    """Per (system, station id), NULL ids included: the newest report and ``n_rows``.

    The NULL-id group of a system counts the rows that fail the not-null check on
    ``station_id``, so the check and the latest status come from one aggregation.
    """
    reports = stg_status.withColumn("system_url", system_url())
    order = [*null_high("loaded_at"), *null_high("last_reported_at")]
    return latest_by(reports, ["system_url", "station_id"], order, list(LATEST_STATUS_COLUMNS),
                     [F.count(F.lit(1)).alias("n_rows")])


def latest_from_groups(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("station_id").isNotNull()).select(*LATEST_STATUS_COLUMNS)


def latest_station_status(stg_status: DataFrame) -> DataFrame:
    """Newest status row of every (system, station): greatest ``loaded_at`` then
    greatest ``last_reported_at``, NULL ranking above every value in both."""
    reports = stg_status.where(F.col("station_id").isNotNull()).withColumn("system_url", system_url())
    order = [*null_high("loaded_at"), *null_high("last_reported_at")]
    return latest_by(reports, ["system_url", "station_id"], order, list(LATEST_STATUS_COLUMNS))


def availability(stg_information: DataFrame, latest: DataFrame) -> DataFrame:
    """Join every listed station to its latest status (left join on system and id).

    Both sides hold one row per station, not per report, so the join is small
    whatever the history length; AQE broadcasts the smaller side when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    ``has_status`` tells matched rows apart even when their status fields are NULL.
    """
    info = stg_information.withColumn("system_url", system_url())
    status = latest.select(
        "system_url", "station_id", "num_bikes_available", "num_ebikes_available",
        "num_docks_available", "is_renting", "last_reported_at", F.lit(True).alias("has_status"),
    )
    joined = info.join(status, ["system_url", "station_id"], "left")
    return joined.withColumn(
        "pct_bikes_available", safe_percentage("num_bikes_available", "capacity")
    )


def mart_station_availability(stg_information: DataFrame, stg_status: DataFrame) -> DataFrame:
    """Current bikes and docks for every station of each system's newest station list."""
    out = availability(stg_information, latest_station_status(stg_status))
    return out.select(*MART_AVAILABILITY_COLUMNS)
