"""Validate arriving feed responses and land each accepted one exactly once.

A response is accepted when its HTTP status is 200 and its body is exactly one
JSON object with no repeated key in any object (white space and line breaks
between tokens are fine). Everything else is quarantined with a reason:
``http_error``, ``empty`` (NULL or blank body) or ``malformed``.

The check runs on the JVM. ``try_parse_json`` rejects malformed text and
repeated keys but ignores text after the first value, so the body is parsed
inside ``[...]`` (a second element or a stray ``}`` then fails) and inside
``{"k": ...}`` (a stray ``]`` then fails); together they accept exactly one value,
and a leading ``{`` makes it an object. That parser also refuses long values, keys and
numbers and deep nesting, so every object it rejects is read again without such limits.

Responses are delivered at least once; copies share a ``response_id``. Landing
appends only ids that the landing table does not hold yet, so reruns and
redeliveries never add a row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.json_text import is_object_of_any_size
from feedyard.sources.tables import append_new

LANDED_SCHEMA = (
    "response_id bigint, logical_date timestamp_ntz, loaded_at timestamp_ntz, feed_url string, raw_json string"
)
QUARANTINE_SCHEMA = (
    "response_id bigint, feed string, feed_url string, status_code int, received_at timestamp_ntz, reason string"
)


def is_single_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object without repeated keys."""
    as_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one_value = as_array.isNotNull() & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    starts_object = body.rlike(r"^\s*\{")
    accepted = F.when(starts_object & one_value, as_member.isNotNull()).otherwise(F.lit(False))
    # Only bodies in doubt reach Python; all others go there as NULL.
    return accepted | is_object_of_any_size(F.when(~accepted & starts_object, body))


def rejection_reason(status_code: Column, body: Column) -> Column:
    blank = body.isNull() | body.rlike(r"(?U)^\s*$")
    return (
        F.when(status_code != 200, F.lit("http_error"))
        .when(blank, F.lit("empty"))
        .when(~is_single_json_object(body), F.lit("malformed"))
    )


def scheduled_time(text: Column) -> Column:
    """The date and time written in a ``logical_date`` text; any UTC offset is dropped, not applied."""
    bare = F.regexp_replace(F.trim(text), r"(?i)(z|[+-]\d{2}(:?\d{2})?)$", "")
    return F.regexp_replace(bare, "T", " ").cast("timestamp_ntz")


def classify(responses: DataFrame) -> DataFrame:
    """One row per ``response_id`` with its ``reason`` (NULL when accepted).

    Copies of a response are identical, so one is kept before the (costly) body
    check; the de-duplication is a hash aggregation combined map-side.
    """
    unique = responses.dropDuplicates(["response_id"])
    return unique.withColumn("reason", rejection_reason(F.col("status_code"), F.col("body")))


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "response_id",
        scheduled_time(F.col("logical_date")).alias("logical_date"),
        F.col("received_at").alias("loaded_at"),
        "feed_url",
        F.col("body").alias("raw_json"),
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "feed", "feed_url", "status_code", "received_at", "reason"
    )


def land_classified(classified: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Append accepted responses to a landing table and rejected ones to the quarantine, each id once."""
    append_new(accepted_rows(classified), landing_path, "response_id", LANDED_SCHEMA)
    append_new(rejected_rows(classified), quarantine_path, "response_id", QUARANTINE_SCHEMA)


def ingest_feed(spark: SparkSession, responses: DataFrame, feed: str, landing_path: str,
                quarantine_path: str) -> DataFrame:
    """Validate the responses of ``feed``, append accepted ones to the landing
    table and rejected ones to the quarantine (both created if absent).

    Returns the landing table as stored afterwards.
    """
    classified = classify(responses.where(F.col("feed") == feed)).persist()
    try:
        land_classified(classified, landing_path, quarantine_path)
    finally:
        classified.unpersist()
    return spark.read.schema(LANDED_SCHEMA).parquet(landing_path)
