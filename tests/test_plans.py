"""Physical plans: no Python evaluation in the analytics, few exchanges, pruned scans."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from skyledger.plans import weather
from skyledger.plans.hourly import clustered_by_date
from skyledger.schemas import API_MEASURES
from skyledger.session import new_workspace


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_reads_only_needed_columns(spark, small_dir):
    df = weather.city_analytics_rows(spark, small_dir)
    plan = plan_text(df)
    assert "humidity" not in plan and "cloud_cover" not in plan
    assert "EvalPython" not in plan


def test_reports_stay_in_the_jvm(spark, small_dir):
    for fn in (weather.daily_summary, weather.correlation_matrix, weather.city_report_card,
               weather.dropped_revisions, weather.wind_distribution):
        assert "EvalPython" not in plan_text(fn(spark, small_dir))


@pytest.mark.parametrize("report, readings", [
    ("city_avg_temperature", weather.TEMPERATURE), ("city_total_precipitation", ["precipitation"]), ("city_day_night", weather.TEMPERATURE),
    ("city_temperature_trend", weather.TEMPERATURE), ("city_report_card", weather.CLIMATE), ("monthly_city_climate", weather.CLIMATE),
    ("trailing_week_city_report", weather.CLIMATE), ("anomaly_report", weather.CLIMATE),
])
def test_reports_scan_only_the_readings_they_use(spark, small_dir, monkeypatch, report, readings):
    # Positions are given to checkpointed rows, whose plan shows no scan.
    monkeypatch.setattr("skyledger.operators.reports.leaderboard", lambda df, order: df)
    scans = re.findall(r"FileScan parquet \[([^]]*)", plan_text(getattr(weather, report)(spark, small_dir)))
    assert set(re.findall(r"\w+", " ".join(scans))) & set(API_MEASURES) == set(readings)


@pytest.mark.parametrize("query", [weather.enrich_hourly, weather.daily_summary, weather.correlation_matrix, weather.monthly_city_climate])
def test_no_scan_task_sorts_its_rows(spark, small_dir, query):
    # Dense files have very many rows a task: rows are sorted after the first shuffle only.
    lines = plan_text(query(spark, small_dir)).split("\n")
    for scan in (k for k, line in enumerate(lines) if "FileScan" in line):
        steps = list(takewhile(lambda line: "Exchange" not in line, reversed(lines[:scan])))
        assert len(steps) < scan and not any("Sort" in step for step in steps)


def test_rows_are_worked_out_once_for_a_write_by_date(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(day):
        seen.add(1)
        return day

    rows = spark.range(1000).select("id", F.udf(counted, "long")(F.col("id") % 5).alias("date"))
    path = f"{new_workspace(spark, 'once')}/rows"
    clustered_by_date(rows).write.partitionBy("date").parquet(path)
    assert seen.value == spark.read.parquet(path).count() == 1000
