"""Named queries over the stored history: forecasts, versions, percentiles and subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import reports, versions
from skyledger.operators.feed import accepted_rows
from skyledger.operators.forecast import next_day_forecast
from skyledger.plans import weather
from skyledger.session import new_workspace
from skyledger.sources.tables import read_observations


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str, checked_days: int = 90) -> DataFrame:
    """Forecasts for the latest ``checked_days`` and the day after, beside what came true."""
    path = f"{new_workspace(spark, 'next_day_temperature_forecast')}/daily_mean"
    weather.daily_mean(spark, tables_dir).where("avg_temperature IS NOT NULL").write.parquet(path)
    daily = spark.read.parquet(path)
    newest = daily.agg(F.max("date")).first()[0]
    return next_day_forecast(daily, (newest or dt.date.max) - dt.timedelta(days=checked_days))


def hourly_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every version of each stored hour's readings and returns them; see ``versions.as_of``."""
    path = f"{new_workspace(spark, 'hourly_reading_history')}/versions"
    versions.reading_versions(accepted_rows(read_observations(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of each city's hourly temperature by month, from stored daily summaries."""
    path = f"{new_workspace(spark, 'temperature_percentiles')}/daily_sketches"
    reports.daily_sketches(weather.hourly(spark, tables_dir, weather.TEMPERATURE)).write.parquet(path)
    months = {"year": F.year("date"), "month": F.month("date")}
    return reports.percentiles(spark.read.parquet(path).withColumns(months), ["city", *months])


def climate_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One climate report with subtotals by city, country, month, country and month, and overall."""
    return reports.climate_subtotals(weather.hourly(spark, tables_dir, weather.CLIMATE))
