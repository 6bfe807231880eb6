"""Column expressions shared by every model.

All timestamps in this library are zone-less (``TIMESTAMP_NTZ``) UTC wall-clock
values, so every time helper here is computed from a zone-less epoch and never
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Mean radius of the Earth in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def system_url(feed_url: Column | str = "feed_url") -> Column:
    """A bike system is its feed URL without the last ``/`` segment."""
    return F.regexp_replace(_col(feed_url), "/[^/]*$", "")


def moment(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; a plain datetime literal would be read in the session's zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Whole epoch seconds to a zone-less UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, epoch())


def ntz_to_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp.

    Built from the calendar fields, which a ``TIMESTAMP_NTZ`` carries without any
    zone, so the value never passes through the session time zone (casting to a
    zoned timestamp would shift wall-clock times that fall into a daylight-saving
    gap of that zone).
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c)
    return days * F.lit(86_400_000_000) + whole * F.lit(1_000_000) + (seconds * 1_000_000).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return ntz_to_epoch_micros(end) - ntz_to_epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions included."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a zone-less timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    micros = ntz_to_epoch_micros(ts)
    slot = F.floor(micros / F.lit(step)).cast("bigint") * F.lit(step)

    return F.timestamp_add("MICROSECOND", slot, epoch())


def add_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """Shift a zone-less timestamp by whole seconds."""
    amount = seconds * F.lit(1_000_000) if isinstance(seconds, Column) else F.lit(seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", amount.cast("bigint"), _col(ts))


def to_day(ts: Column | str) -> Column:
    """UTC calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def safe_percentage(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero or NULL whole.

    The division runs in decimal arithmetic so that ties such as 6.25 round up
    exactly as written, and the result is returned as a double.
    """
    numerator = _col(part).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    denominator = F.nullif(_col(whole).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(numerator / denominator, digits).cast("double")


def mean_sum(value: Column | str) -> Column:
    """Exact decimal sum used by :func:`rounded_mean`; pair it with ``F.count``."""
    return F.sum(_col(value).cast("decimal(24,9)"))


def rounded_mean(total: Column | str, n: Column | str, digits: int) -> Column:
    """Exact arithmetic mean ``total / n`` rounded half away from zero, as a double.

    ``total`` must come from :func:`mean_sum`. The rounding is done with integral
    division on decimals, so no intermediate value is rounded: a mean of 63.5
    always gives 64 and -0.25 gives -0.3, whatever the group size.
    """
    total_c, n_c = _col(total), _col(n)
    scale = 10**digits
    twice_scale = F.lit(2 * scale).cast(f"decimal({len(str(2 * scale))},0)")
    n_dec = n_c.cast("decimal(20,0)")
    numerator = F.abs(total_c) * twice_scale + n_dec
    denominator = n_dec * F.lit(2).cast("decimal(1,0)")
    quotient = _integral_divide(numerator, denominator)
    value = F.signum(total_c) * quotient / F.lit(float(scale))
    return F.when(n_c > 0, value.cast("double"))


def _integral_divide(numerator: Column, denominator: Column) -> Column:
    """Exact quotient truncated toward zero (SQL ``div``), returned as bigint."""
    return F.call_function("div", numerator, denominator)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of :data:`EARTH_RADIUS_M`."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def url_query_param(url: Column | str, name: str) -> Column:
    """Decimal value of a ``name=`` query parameter of a URL, NULL when absent."""
    return F.regexp_extract(_col(url), rf"[?&]{name}=([-+]?[0-9]*\.?[0-9]+)", 1).try_cast("double")


def null_high(c: Column | str) -> list[Column]:
    """Sort key parts that make NULL rank above every value under ``max``."""
    c = _col(c)
    return [c.isNull(), c]
