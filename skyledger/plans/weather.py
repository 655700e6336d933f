"""Named weather queries over a data folder holding the Parquet tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
The stored hourly table is derived from the observation feed the way the
load keeps it: accepted rows, first delivery of each (city, time) wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics as A
from skyledger.operators import audit as AU
from skyledger.operators import daily as D
from skyledger.operators import quality as Q
from skyledger.operators import reports as R
from skyledger.operators.enrich import raw_projection
from skyledger.operators.feed import accepted_rows, nan_as_null
from skyledger.plans.hourly import first_deliveries, stored_hours
from skyledger.schemas import HOURLY_COLUMNS
from skyledger.sources.tables import read_observations

# Default place for the single-city trend report: the most often fetched one.
DEFAULT_TREND_CITY = "Valmora"

# Labels of the six hourly measures in the correlation matrix.
CORRELATION_MEASURES = {
    "temperature": "temperature_celsius",
    "humidity": "humidity_percent",
    "precipitation": "precipitation_mm",
    "wind_speed": "wind_speed_kmh",
    "pressure": "pressure_hpa",
    "cloud_cover": "cloud_cover_percent",
}


TEMPERATURE = ["temperature_2m"]
# Readings behind the reports that combine temperature, rain and wind.
CLIMATE = ["temperature_2m", "precipitation", "wind_speed_10m"]


def hourly(spark: SparkSession, tables_dir: str, readings: list[str] | None = None) -> DataFrame:
    """Enriched hourly rows, one per (city, time), first delivery kept.

    ``readings`` names the API readings a query needs (all when ``None``),
    so the scan and the dedupe shuffle carry nothing else.
    """
    return stored_hours(read_observations(spark, tables_dir), readings)


def enrich_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly(spark, tables_dir).select(*HOURLY_COLUMNS)


def raw_weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_projection(hourly(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_summary(hourly(spark, tables_dir))


def daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_mean(hourly(spark, tables_dir, TEMPERATURE))


def analytics_from_hourly(h: DataFrame, place: tuple[str, ...] = ("city",)) -> DataFrame:
    return A.city_analytics(D.daily_mean(h), place)


def city_analytics_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics rows without writing them anywhere."""
    return analytics_from_hourly(hourly(spark, tables_dir, TEMPERATURE))


def city_analytics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics_from_hourly(hourly(spark, tables_dir, TEMPERATURE), ("city", "country"))


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_mean(daily_mean(spark, tables_dir)).select(
        "city", "country", "date", "avg_temperature", "rolling_avg_7d"
    )


def temperature_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.temperature_rank(daily_mean(spark, tables_dir))


def anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = A.anomaly_flag(A.baseline(daily_mean(spark, tables_dir)))
    return df.select(
        "city", "country", "date", "avg_temperature", "city_mean_temp", "city_stddev_temp", "is_anomaly"
    )


def hottest_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hottest_per_day(temperature_rank(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly(spark, tables_dir, CLIMATE)
    return R.anomaly_report(analytics_from_hourly(h), D.daily_summary(h))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly(spark, tables_dir, [])
    return R.dataset_overview(h, D.daily_keys(h))


def approx_dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly(spark, tables_dir, [])
    return R.dataset_overview(h, D.daily_keys(h), approx=True)


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_values(first_deliveries(read_observations(spark, tables_dir), []), "city")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.correlation_matrix(hourly(spark, tables_dir), CORRELATION_MEASURES)


def wind_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.wind_distribution(hourly(spark, tables_dir, ["wind_speed_10m"]))


def precipitation_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.precipitation_distribution(hourly(spark, tables_dir, ["precipitation"]))


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly(spark, tables_dir, CLIMATE)
    return R.monthly_city_climate(D.daily_summary(h), analytics_from_hourly(h))


def trailing_week_city_report(
    spark: SparkSession,
    tables_dir: str,
    anchor: dt.date | None = None,
    lag: int = 0,
) -> DataFrame:
    """Weekly report; the anchor defaults to the newest daily date."""
    feed = read_observations(spark, tables_dir)
    if anchor is None:
        # The newest stored date; one scalar computed without a shuffle.
        anchor = accepted_rows(feed).agg(F.max(F.to_date("time"))).first()[0]
    return R.trailing_week_report(D.daily_summary(stored_hours(feed, CLIMATE)), F.lit(anchor), lag)


def city_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_avg_temperature(daily_mean(spark, tables_dir))


def city_total_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_total_precipitation(D.daily_summary(hourly(spark, tables_dir, ["precipitation"])))


def city_day_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_day_night(D.daily_summary(hourly(spark, tables_dir, TEMPERATURE)))


def city_report_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly(spark, tables_dir, CLIMATE)
    return R.city_report_card(D.daily_summary(h), R.wind_distribution(h), analytics_from_hourly(h))


def city_temperature_trend(
    spark: SparkSession, tables_dir: str, city: str = DEFAULT_TREND_CITY
) -> DataFrame:
    return R.city_trend(daily_mean(spark, tables_dir), city)


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.hourly_coverage(hourly(spark, tables_dir, TEMPERATURE))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_profile(read_observations(spark, tables_dir))


def feed_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind real time each delivery batch of the feed runs."""
    return Q.delivery_lag(read_observations(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.constraint_violations(nan_as_null(read_observations(spark, tables_dir)))



def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_rows(read_observations(spark, tables_dir))


def dropped_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.dropped_revisions(_accepted(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.late_arrivals(_accepted(spark, tables_dir))


def repeated_wall_clock_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.repeated_wall_clock_hours(_accepted(spark, tables_dir))


def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.city_name_collisions(accepted_rows(read_observations(spark, tables_dir)))
