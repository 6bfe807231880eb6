"""Landing tables: the append-only tables that hold one row per feed load.

Every landing table has the envelope ``logical_date, loaded_at, feed_url,
raw_json``; the payload stays raw JSON text and is typed on read by the staging
models. Tables are read with declared schemas, never inferred, so that a reader
only pulls the columns it projects (Parquet column pruning) and new payload
fields never change a table's schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_SCHEMA = "logical_date timestamp_ntz, loaded_at timestamp_ntz, feed_url string, raw_json string"
RESPONSES_SCHEMA = (
    "response_id bigint, feed string, feed_url string, logical_date string, "
    "received_at timestamp_ntz, status_code int, body string"
)
REQUESTS_SCHEMA = "request_id bigint, feed string, feed_url string, logical_date timestamp_ntz"
RECORDINGS_SCHEMA = (
    "request_id bigint, attempt int, received_at timestamp_ntz, status_code int, body string"
)
BUILD_RUNS_SCHEMA = (
    "run_id bigint, feed string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "newest_loaded_at timestamp_ntz, outcome string"
)

# Feed names, the landing table of each, and the polling interval in seconds.
WEATHER = "weather"
STATION_STATUS = "station_status"
STATION_INFORMATION = "station_information"
FEEDS = (WEATHER, STATION_STATUS, STATION_INFORMATION)
FEED_TABLES = {
    WEATHER: "weather_raw",
    STATION_STATUS: "station_status_raw",
    STATION_INFORMATION: "station_information_raw",
}
FEED_INTERVAL_S = {WEATHER: 3600, STATION_STATUS: 900, STATION_INFORMATION: 86400}


@dataclass(frozen=True)
class Catalog:
    """Locates the tables of one deployment under a base directory.

    A table ``name`` lives at ``{base_dir}/{name}{suffix}``; it may be a single
    Parquet file or a directory of Parquet files. Landing rows that a run adds while
    the given tables stay as they are lie at ``{landed}/{name}`` and are read with them.
    """

    base_dir: str
    suffix: str = ".parquet"
    landed: str | None = None

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Table ``name`` with exactly the declared columns (folder partition
        columns such as an ingestion ``batch_id`` are not carried along)."""
        columns = [part.split()[0] for part in schema.split(",")]
        return spark.read.schema(schema).parquet(self.path(name)).select(*columns)

    def landing(self, spark: SparkSession, feed: str) -> DataFrame:
        rows = self.read(spark, FEED_TABLES[feed], LANDING_SCHEMA)
        if self.landed:
            rows = rows.unionByName(Catalog(self.landed, suffix="").read(spark, FEED_TABLES[feed], LANDING_SCHEMA))
        return rows

    def weather(self, spark: SparkSession) -> DataFrame:
        return self.landing(spark, WEATHER)

    def status(self, spark: SparkSession) -> DataFrame:
        return self.landing(spark, STATION_STATUS)

    def information(self, spark: SparkSession) -> DataFrame:
        return self.landing(spark, STATION_INFORMATION)

    def responses(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "feed_responses", RESPONSES_SCHEMA)

    def requests(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "feed_requests", REQUESTS_SCHEMA)

    def recordings(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "recorded_responses", RECORDINGS_SCHEMA)

    def build_runs(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "build_runs", BUILD_RUNS_SCHEMA)


def all_landing(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """The three landing tables stacked, with a ``feed`` column naming the source."""
    frames = [catalog.landing(spark, feed).withColumn("feed", F.lit(feed)) for feed in FEEDS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def feed_interval(feed_col: str = "feed"):
    """The polling interval in seconds of the feed named in ``feed_col``."""
    expr = None
    for feed, seconds in FEED_INTERVAL_S.items():
        expr = (F.when if expr is None else expr.when)(F.col(feed_col) == feed, F.lit(seconds))
    return expr


def load_timestamp():
    """The current time as a zone-less UTC timestamp (the time rows are appended)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.current_timestamp())


def append_raw(payloads: DataFrame, path: str) -> None:
    """Append fetched payloads (``logical_date`` text, ``feed_url``, ``body``) to a
    landing table, stamping ``loaded_at`` with the append time.

    Every payload is kept, repeats included: the landing table is an append-only
    record of what was received.
    """
    from feedyard.sources.responses import scheduled_time

    rows = payloads.select(
        scheduled_time(F.col("logical_date")).alias("logical_date"),
        load_timestamp().alias("loaded_at"),
        "feed_url",
        F.col("body").alias("raw_json"),
    )
    rows.write.mode("append").parquet(path)


def register_views(spark: SparkSession, catalog: "Catalog", prefix: str = "") -> list[str]:
    """Publish the three staging models as temporary views for SQL users."""
    from feedyard.plans import staging

    views = {
        "stg_weather": staging.stg_weather(catalog.weather(spark)),
        "stg_station_status": staging.stg_station_status(catalog.status(spark)),
        "stg_station_information": staging.stg_station_information(catalog.information(spark)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{n}" for n in views]
