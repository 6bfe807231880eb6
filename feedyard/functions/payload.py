"""Declared payload schemas and typed field readers for the three feeds.

Payloads are parsed with ``from_json`` against declared schemas that name only
the fields the models use, so the parse stays on the JVM and skips everything
else. Spark's JSON reader hands a non-string token to a string field as its JSON
text (the number 72 becomes ``'72'``, ``true`` becomes ``'true'``). The typing
rules are:

* text fields keep numbers as their digits;
* integer fields are read as exact decimals and go through ``decimal(38,0)``,
  which rounds half away from zero (63.5 gives 64, -2.5 gives -3);
* flags are true exactly when the value equals 1 (JSON ``true`` counts as 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.columns import epoch_seconds_to_ntz


# Leaf types of the typed payload schemas. Integers are read as exact decimals
# (a digit string such as "19" is accepted too) and rounded by :func:`as_bigint`;
# flags and identifiers stay text so that ``true``, ``2`` or ``72`` keep their
# meaning. Typed leaves parse markedly faster than text leaves, because Spark
# re-serialises every non-string token it hands to a string field.
NUMBER = T.DecimalType(38, 9)
REAL = T.DoubleType()
TEXT = T.StringType()

WEATHER_LEAVES = {
    "dt": NUMBER, "name": TEXT, "main": TEXT, "description": TEXT, "temp": REAL, "feels_like": REAL,
    "temp_min": REAL, "temp_max": REAL, "humidity": NUMBER, "pressure": NUMBER, "speed": REAL, "deg": NUMBER,
    "all": NUMBER, "visibility": NUMBER,
}
STATION_LEAVES = {
    "last_updated": NUMBER, "station_id": TEXT, "num_bikes_available": NUMBER, "num_ebikes_available": NUMBER,
    "num_docks_available": NUMBER, "is_renting": TEXT, "is_returning": TEXT, "last_reported": NUMBER,
    "name": TEXT, "short_name": TEXT, "lat": REAL, "lon": REAL, "capacity": NUMBER, "region_id": TEXT,
}


def _leaves(names: tuple[str, ...], types: dict[str, T.DataType] | None) -> list[T.StructField]:
    return [T.StructField(n, types[n] if types else TEXT) for n in names]


def weather_payload(types: dict[str, T.DataType] | None = WEATHER_LEAVES) -> T.StructType:
    return T.StructType(
        _leaves(("dt", "name"), types)
        + [
            T.StructField("weather", T.ArrayType(T.StructType(_leaves(("main", "description"), types)))),
            T.StructField(
                "main",
                T.StructType(_leaves(("temp", "feels_like", "temp_min", "temp_max", "humidity", "pressure"), types)),
            ),
            T.StructField("wind", T.StructType(_leaves(("speed", "deg"), types))),
            T.StructField("clouds", T.StructType(_leaves(("all",), types))),
        ]
        + _leaves(("visibility",), types)
    )


STATUS_ELEMENT_FIELDS = (
    "station_id",
    "num_bikes_available",
    "num_ebikes_available",
    "num_docks_available",
    "is_renting",
    "is_returning",
    "last_reported",
)
INFORMATION_ELEMENT_FIELDS = ("station_id", "name", "short_name", "lat", "lon", "capacity", "region_id")


def station_payload(fields: tuple[str, ...], types: dict[str, T.DataType] | None = STATION_LEAVES) -> T.StructType:
    element = T.StructType(_leaves(fields, types))
    data = T.StructType([T.StructField("stations", T.ArrayType(element))])
    return T.StructType(_leaves(("last_updated",), types) + [T.StructField("data", data)])


WEATHER_PAYLOAD = weather_payload()
STATUS_PAYLOAD = station_payload(STATUS_ELEMENT_FIELDS)
INFORMATION_PAYLOAD = station_payload(INFORMATION_ELEMENT_FIELDS)

# Text-leaf forms: every present, non-null value is kept, whatever its JSON type.
WEATHER_PAYLOAD_TEXT = weather_payload(None)
STATUS_PAYLOAD_TEXT = station_payload(STATUS_ELEMENT_FIELDS, None)
INFORMATION_PAYLOAD_TEXT = station_payload(INFORMATION_ELEMENT_FIELDS, None)


def parse(raw_json: Column | str, schema: T.StructType) -> Column:
    raw = F.col(raw_json) if isinstance(raw_json, str) else raw_json
    return F.from_json(raw, schema)


def as_double(token: Column) -> Column:
    return token.cast("double")


def as_bigint(token: Column) -> Column:
    """Integer reading: rounds a fraction half away from zero, raises on bad text."""
    return token.cast("decimal(38,0)").cast("bigint")


def as_flag(token: Column) -> Column:
    """True when the value equals 1 (JSON ``true`` counts as 1), false otherwise."""
    return (
        F.when(token == F.lit("true"), F.lit(True))
        .when(token == F.lit("false"), F.lit(False))
        .otherwise(token.try_cast("double") == F.lit(1.0))
    )


def as_epoch_ntz(token: Column) -> Column:
    """Epoch seconds (a JSON number) to a zone-less UTC timestamp."""
    return epoch_seconds_to_ntz(as_bigint(token))