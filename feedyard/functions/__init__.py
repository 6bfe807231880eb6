"""Column-level building blocks: payload typing, time arithmetic, rounding."""

from feedyard.functions.columns import (
    EARTH_RADIUS_M,
    add_seconds,
    epoch_seconds_to_ntz,
    floor_time,
    haversine_m,
    mean_sum,
    null_high,
    rounded_mean,
    safe_percentage,
    seconds_between,
    system_url,
    to_day,
    url_query_param,
)

__all__ = [
    "EARTH_RADIUS_M",
    "add_seconds",
    "epoch_seconds_to_ntz",
    "floor_time",
    "haversine_m",
    "mean_sum",
    "null_high",
    "rounded_mean",
    "safe_percentage",
    "seconds_between",
    "system_url",
    "to_day",
    "url_query_param",
]
