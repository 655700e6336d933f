"""Enrichment of hourly readings: unit names, calendar fields and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import (
    day_name,
    fahrenheit,
    is_daytime,
    precipitation_category,
    wind_category,
)
from skyledger.schemas import (
    HOURLY_COLUMNS,
    MEASURE_RENAMES,
    RAW_WEATHER_COLUMNS,
)

_ENGINE_TO_API = {v: k for k, v in MEASURE_RENAMES.items()}


def rename_measures(df: DataFrame) -> DataFrame:
    """API reading names to unit-bearing names."""
    return df.withColumnsRenamed(
        {k: v for k, v in MEASURE_RENAMES.items() if k in df.columns}
    )


def enrich(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Hourly rows under API names -> the enriched ``weather_hourly`` columns.

    Adds date, hour, weekday, month, year, the daytime flag, Fahrenheit and
    the wind and precipitation classes. ``keep`` lists extra input columns
    to carry in front of the hourly columns. Readings absent from the input
    (pruned by the caller) are left out of the output with their derived
    columns.
    """
    keep = list(keep or [])
    r = rename_measures(df)
    t = F.col("time")
    r = r.withColumns(
        {
            "date": F.to_date(t),
            "hour": F.hour(t),
            "day_of_week": day_name(t),
            "month": F.month(t),
            "year": F.year(t),
        }
    ).withColumn("is_daytime", is_daytime("hour"))
    derived = {
        "temperature_fahrenheit": ("temperature_celsius", fahrenheit),
        "wind_category": ("wind_speed_kmh", wind_category),
        "precipitation_category": ("precipitation_mm", precipitation_category),
    }
    # A reading left out upstream (column pruning) leaves out what derives from it.
    r = r.withColumns({out: fn(src) for out, (src, fn) in derived.items() if src in r.columns})
    return r.select(*keep, *[c for c in HOURLY_COLUMNS if c in r.columns])


def raw_projection(hourly: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enriched rows back to the raw table's columns under the API names."""
    return hourly.withColumnsRenamed(
        {k: v for k, v in _ENGINE_TO_API.items() if k in hourly.columns}
    ).select(*(keep or []), *RAW_WEATHER_COLUMNS)
