"""Each weather query against its expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from skyledger.plans import storage, weather
from skyledger.plans import weather_sql as S
from tests.conftest import assert_same_rows, duck

CASES = {
    "enrich_hourly": (weather.enrich_hourly, S.ENRICH_HOURLY_SQL),
    "raw_weather_table": (weather.raw_weather_table, S.RAW_WEATHER_TABLE_SQL),
    "daily_summary": (weather.daily_summary, S.DAILY_SUMMARY_SQL),
    "daily_mean": (weather.daily_mean, S.DAILY_MEAN_SQL),
    "city_analytics": (weather.city_analytics_rows, S.CITY_ANALYTICS_SQL),
    "city_analytics_by_country": (weather.city_analytics_by_country, S.CITY_ANALYTICS_BY_COUNTRY_SQL),
    "rolling_average": (weather.rolling_average, S.ROLLING_AVERAGE_SQL),
    "temperature_rank": (weather.temperature_rank, S.TEMPERATURE_RANK_SQL),
    "anomaly_flags": (weather.anomaly_flags, S.ANOMALY_FLAGS_SQL),
    "hottest_city_per_day": (weather.hottest_city_per_day, S.HOTTEST_CITY_PER_DAY_SQL),
    "anomaly_report": (weather.anomaly_report, S.ANOMALY_REPORT_SQL),
    "dataset_overview": (weather.dataset_overview, S.DATASET_OVERVIEW_SQL),
    "distinct_cities": (weather.distinct_cities, S.DISTINCT_CITIES_SQL),
    "correlation_matrix": (weather.correlation_matrix, S.CORRELATION_MATRIX_SQL),
    "wind_distribution": (weather.wind_distribution, S.WIND_DISTRIBUTION_SQL),
    "precipitation_distribution": (weather.precipitation_distribution, S.PRECIPITATION_DISTRIBUTION_SQL),
    "monthly_city_climate": (weather.monthly_city_climate, S.MONTHLY_CITY_CLIMATE_SQL),
    "trailing_week_city_report": (weather.trailing_week_city_report, S.TRAILING_WEEK_CITY_REPORT_SQL),
    "city_avg_temperature": (weather.city_avg_temperature, S.CITY_AVG_TEMPERATURE_SQL),
    "city_total_precipitation": (weather.city_total_precipitation, S.CITY_TOTAL_PRECIPITATION_SQL),
    "city_day_night": (weather.city_day_night, S.CITY_DAY_NIGHT_SQL),
    "city_report_card": (weather.city_report_card, S.CITY_REPORT_CARD_SQL),
    "city_temperature_trend": (weather.city_temperature_trend, S.CITY_TEMPERATURE_TREND_SQL),
    "hourly_coverage": (weather.hourly_coverage, S.HOURLY_COVERAGE_SQL),
    "null_profile": (weather.null_profile, S.NULL_PROFILE_SQL),
    "constraint_violations": (weather.constraint_violations, S.CONSTRAINT_VIOLATIONS_SQL),
    "feed_delivery_lag": (weather.feed_delivery_lag, S.FEED_DELIVERY_LAG_SQL),
    "dropped_revisions": (weather.dropped_revisions, S.DROPPED_REVISIONS_SQL),
    "late_arrivals": (weather.late_arrivals, S.LATE_ARRIVALS_SQL),
    "repeated_wall_clock_hours": (weather.repeated_wall_clock_hours, S.REPEATED_WALL_CLOCK_HOURS_SQL),
    "city_name_collisions": (weather.city_name_collisions, S.CITY_NAME_COLLISIONS_SQL),
    "insert_new_hours": (storage.insert_new_hours, S.INSERT_NEW_HOURS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, folder):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{folder}"
    fn, sql = CASES[name]
    got = fn(spark, tables_dir)
    rel = duck(tables_dir).sql(sql)
    cols = got.columns
    assert sorted(cols) == sorted(rel.columns), (cols, rel.columns)
    records = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    assert_same_rows(got, records, cols)
