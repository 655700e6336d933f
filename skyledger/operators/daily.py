"""Daily roll-ups of the stored hourly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact_mean

DAILY_KEYS = ["city", "country", "date"]


def daily_summary(hourly: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Eleven daily measures per (city, country, date) in one aggregation pass.

    NULL readings are skipped; a measure without values is NULL; nothing is
    rounded. Day and night means use the ``is_daytime`` flag. The mean
    temperature, which ranks and anomaly flags compare, is an exact mean.
    Readings absent from the input (pruned by the caller) are left out with
    their measures.
    """
    t = F.col("temperature_celsius")
    measures = {
        "temperature_celsius": [exact_mean(t).alias("avg_temperature"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature")],
        "humidity_percent": [F.avg("humidity_percent").alias("avg_humidity")],
        "precipitation_mm": [F.sum("precipitation_mm").alias("total_precipitation")],
        "wind_speed_kmh": [F.avg("wind_speed_kmh").alias("avg_wind_speed"), F.max("wind_speed_kmh").alias("max_wind_speed")],
        "pressure_hpa": [F.avg("pressure_hpa").alias("avg_pressure")],
        "cloud_cover_percent": [F.avg("cloud_cover_percent").alias("avg_cloud_cover")],
    }
    found = [m for reading, own in measures.items() if reading in hourly.columns for m in own]
    if "temperature_celsius" in hourly.columns:
        day = F.col("is_daytime")
        found += [F.avg(F.when(day, t)).alias("daytime_avg_temp"), F.avg(F.when(~day, t)).alias("nighttime_avg_temp")]
    return hourly.groupBy(*keys).agg(*found)


def daily_mean(hourly: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """Mean temperature per (city, country, date) straight from hourly rows."""
    return hourly.groupBy(*keys).agg(exact_mean("temperature_celsius").alias("avg_temperature"))


def daily_keys(hourly: DataFrame, keys: Sequence[str] = DAILY_KEYS) -> DataFrame:
    """The (city, country, date) groups present in the hourly rows."""
    return hourly.select(*keys).distinct()
