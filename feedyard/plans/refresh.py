"""The transform run: build the models, check them, publish the marts.

* :func:`build_models` - the three staging models and two marts.
* :func:`check_suite` - the ten declared data checks.
* :func:`feeds_ready` - whether every feed loaded since the last good build.
* :func:`refresh_marts` - rebuild, check, store the report, publish passing marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import system_url
from feedyard.operators.quality import Check, run_checks
from feedyard.plans import marts, staging
from feedyard.sources.landing import FEEDS, Catalog
from feedyard.sources.tables import publish, replace, save_version

STG_WEATHER = "stg_weather"
STG_STATUS = "stg_station_status"
STG_INFORMATION = "stg_station_information"
MART_WEATHER = "mart_weather_daily"
MART_AVAILABILITY = "mart_station_availability"



def declared_checks() -> tuple[Check, ...]:
    """The ten declared checks. Station ids are unique within their bike system."""
    return (
        Check(STG_WEATHER, "observed_at", "not_null"),
        Check(STG_WEATHER, "loaded_at", "not_null"),
        Check(STG_INFORMATION, "station_id", "not_null"),
        Check(STG_INFORMATION, "station_id", "unique", (system_url(), "station_id")),
        Check(STG_INFORMATION, "station_name", "not_null"),
        Check(STG_STATUS, "station_id", "not_null"),
        Check(MART_WEATHER, "weather_date", "not_null"),
        Check(MART_WEATHER, "weather_date", "unique"),
        Check(MART_AVAILABILITY, "station_id", "not_null"),
        Check(MART_AVAILABILITY, "station_id", "unique", ("system_url", "station_id")),
    )

# The models whose checks gate the publication of each mart.
MART_INPUTS = {
    MART_WEATHER: (MART_WEATHER, STG_WEATHER),
    MART_AVAILABILITY: (MART_AVAILABILITY, STG_STATUS, STG_INFORMATION),
}


WEATHER_PARTIALS = "weather_partials"
STATUS_GROUPS = "status_groups"


def build_models(spark: SparkSession, catalog: Catalog) -> dict[str, DataFrame]:
    """The five models, plus the shared aggregations two of them are built from.

    The weather mart is rounded from per-day partial sums and the availability
    mart joins the per-station groups; the checks on the two large staging
    models are read off the same aggregations, so each payload history is
    parsed once when the checks and marts run together.
    """
    weather = staging.stg_weather(catalog.weather(spark))
    status = staging.stg_station_status(catalog.status(spark))
    information = staging.stg_station_information(catalog.information(spark))
    partials = marts.weather_daily_partials(weather)
    groups = marts.station_groups(status)
    availability = marts.availability(information, marts.latest_from_groups(groups))
    return {
        STG_WEATHER: weather,
        STG_STATUS: status,
        STG_INFORMATION: information,
        MART_WEATHER: marts.finish_weather_daily(partials).orderBy(F.asc_nulls_last("weather_date")),
        MART_AVAILABILITY: availability.select(*marts.MART_AVAILABILITY_COLUMNS),
        WEATHER_PARTIALS: partials,
        STATUS_GROUPS: groups,
    }


def _derived_not_null(models: dict[str, DataFrame]) -> tuple[list[DataFrame], set[tuple[str, str]]]:
    parts, covered = [], set()
    if WEATHER_PARTIALS in models:
        p = models[WEATHER_PARTIALS]
        counts = p.agg(
            F.sum(F.when(F.col("weather_date").isNull(), F.col("observation_count")).otherwise(0)).alias("a"),
            F.sum("null_loaded_n").alias("b"),
        )
        parts.append(counts.selectExpr(
            "stack(2, 'observed_at', coalesce(a, 0L), 'loaded_at', coalesce(b, 0L)) as (column_name, failures)"
        ).withColumn("model", F.lit(STG_WEATHER)))
        covered |= {(STG_WEATHER, "observed_at"), (STG_WEATHER, "loaded_at")}
    if STATUS_GROUPS in models:
        g = models[STATUS_GROUPS]
        counts = g.agg(F.sum(F.when(F.col("station_id").isNull(), F.col("n_rows")).otherwise(0)).alias("a"))
        failures = counts.select(F.lit("station_id").alias("column_name"), F.coalesce("a", F.lit(0)).alias("failures"))
        parts.append(failures.withColumn("model", F.lit(STG_STATUS)))
        covered.add((STG_STATUS, "station_id"))
    return parts, covered


def check_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The ten declared checks as one report (one row per check)."""
    parts, covered = _derived_not_null(models)
    rest = [c for c in declared_checks() if not (c.check == "not_null" and (c.model, c.column) in covered)]
    report = run_checks(models, rest)
    for part in parts:
        report = report.unionByName(part.select(
            "model", "column_name", F.lit("not_null").alias("check_name"),
            F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"),
        ))
    return report


def feeds_ready(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Per feed: newest load, the newest load seen by the last successful build,
    whether it loaded since, and whether all three feeds did."""
    newest = None
    for feed in FEEDS:
        part = catalog.landing(spark, feed).agg(F.max("loaded_at").alias("last_loaded_at"))
        part = part.withColumn("feed", F.lit(feed))
        newest = part if newest is None else newest.unionByName(part)
    baseline = last_successful_baseline(catalog.build_runs(spark))
    joined = newest.join(baseline, "feed", "left")
    fresh = F.col("last_loaded_at").isNotNull() & (
        F.col("baseline_loaded_at").isNull() | (F.col("last_loaded_at") > F.col("baseline_loaded_at"))
    )
    out = joined.withColumn("is_fresh", fresh)
    # Exactly three rows, one per feed, so a window over all of them is tiny.
    every_feed = Window.partitionBy(F.lit(1))
    out = out.withColumn("all_fresh", F.bool_and("is_fresh").over(every_feed))
    return out.select("feed", "last_loaded_at", "baseline_loaded_at", "is_fresh", "all_fresh")


def last_successful_baseline(build_runs: DataFrame) -> DataFrame:
    """``(feed, baseline_loaded_at)`` of the newest successful run (by start, then id)."""
    ok = build_runs.where(F.col("outcome") == "success")
    last = ok.agg(F.max(F.struct("started_at", "run_id")).getField("run_id").alias("run_id"))
    chosen = ok.join(last, "run_id", "left_semi")
    return chosen.groupBy("feed").agg(F.max("newest_loaded_at").alias("baseline_loaded_at"))


def refresh_marts(spark: SparkSession, catalog: Catalog, target_dir: str) -> DataFrame:
    """Rebuild every model in full, run the ten checks, store the report and
    publish each mart whose own checks and input checks all pass.

    The not-null checks of the two large staging models are observed while the
    marts are written (``DataFrame.observe``), so the payload history is parsed
    once per refresh; the marts' own checks run on their stored versions. A mart
    that fails keeps its previous published version readable and unchanged.
    """
    weather_obs, status_obs = Observation("stg_weather_checks"), Observation("stg_station_status_checks")
    weather = staging.stg_weather(catalog.weather(spark)).observe(
        weather_obs,
        F.count_if(F.col("observed_at").isNull()).alias("observed_at"),
        F.count_if(F.col("loaded_at").isNull()).alias("loaded_at"),
    )
    status = staging.stg_station_status(catalog.status(spark)).observe(
        status_obs, F.count_if(F.col("station_id").isNull()).alias("station_id")
    )
    information = staging.stg_station_information(catalog.information(spark))
    built = {
        MART_WEATHER: marts.mart_weather_daily(weather),
        MART_AVAILABILITY: marts.mart_station_availability(information, status),
    }
    written = {name: save_version(built[name], target_dir, name) for name in MART_INPUTS}
    stored = {name: spark.table(version) for name, version in written.items()}

    observed = [
        (STG_WEATHER, column, "not_null", int(value)) for column, value in weather_obs.get.items()
    ] + [(STG_STATUS, column, "not_null", int(value)) for column, value in status_obs.get.items()]
    measured = run_checks(
        {STG_INFORMATION: information, **stored},
        [c for c in declared_checks() if c.model not in (STG_WEATHER, STG_STATUS)],
    )
    observed_df = spark.createDataFrame(
        observed, "model string, column_name string, check_name string, failures bigint"
    )
    report = observed_df.withColumn("passed", F.col("failures") == 0).unionByName(measured)
    order = {(c.model, c.column, c.check): i for i, c in enumerate(declared_checks())}
    rows = sorted(replace(report.coalesce(1), target_dir, "check_report").collect(),
                  key=lambda r: order[(r["model"], r["column_name"], r["check_name"])])
    failures: dict[str, int] = {}
    for row in rows:
        failures[row["model"]] = failures.get(row["model"], 0) + (0 if row["passed"] else 1)

    summary = []
    for name, inputs in MART_INPUTS.items():
        failed = sum(failures.get(m, 0) for m in inputs)
        if failed == 0:
            publish(spark, target_dir, name, written[name])
        summary.append((name, stored[name].count(), failed, failed == 0))
    return spark.createDataFrame(summary, "model string, row_count bigint, failed_checks bigint, published boolean")
