"""Scalar column expressions: all built-in Spark functions, no Python UDFs."""

from skyledger.functions.columns import (
    bucketize,
    date_window,
    day_name,
    exact_mean,
    fahrenheit,
    is_daytime,
    nan_to_null,
    null_or_nan,
    parse_api_time,
    precipitation_category,
    round_half_away,
    utc_date,
    valid_api_time,
    wind_category,
)

__all__ = [
    "bucketize",
    "date_window",
    "day_name",
    "exact_mean",
    "fahrenheit",
    "is_daytime",
    "nan_to_null",
    "null_or_nan",
    "parse_api_time",
    "precipitation_category",
    "round_half_away",
    "utc_date",
    "valid_api_time",
    "wind_category",
]
