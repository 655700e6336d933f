"""Next-day forecasts: better than repeating today, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.forecast import next_day_forecast
from skyledger.plans.history import next_day_temperature_forecast
from skyledger.plans.weather import daily_mean

SCHEMA = "city string, country string, date date, avg_temperature double"
START = dt.date(2025, 1, 1)


def series(city, values, first=0):
    return [(city, "X", START + dt.timedelta(days=first + k), float(v)) for k, v in enumerate(values) if v is not None]


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_contains_every_late_day_and_beats_repeating_it(spark, sf_dir, table):
    folder = sf_dir.replace("sf0.01", table)
    found = next_day_temperature_forecast(spark, folder).toPandas()
    daily = daily_mean(spark, folder).where("avg_temperature is not null").toPandas()
    daily = {(r.city, r.country, r.date): r.avg_temperature for r in daily.itertuples()}
    first = max(d for *_, d in daily) - dt.timedelta(days=90)
    want = {(c, k, d + dt.timedelta(days=1)) for c, k, d in daily if d >= first}
    assert {(r.city, r.country, r.date) for r in found.itertuples()} == want and len(found) == len(want)
    for r in found.itertuples():
        assert r.previous == daily[r.city, r.country, r.date - dt.timedelta(days=1)] and np.isfinite(r.forecast)
        assert daily.get((r.city, r.country, r.date)) == (None if np.isnan(r.actual) else r.actual)
    known = found.dropna(subset="actual")
    assert (known.forecast - known.actual).abs().mean() < (known.previous - known.actual).abs().mean()


def test_finds_a_return_to_the_weekly_mean(spark):
    draw = np.random.default_rng(1)
    rows = series("Alpha", 10 + draw.standard_normal(300)) + series("Beta", 20 + draw.standard_normal(300))
    found = next_day_forecast(spark.createDataFrame(rows, SCHEMA), START + dt.timedelta(days=220)).dropna().toPandas()
    assert (found.forecast - found.actual).abs().mean() < 0.8 * (found.previous - found.actual).abs().mean()


def test_later_values_change_no_forecast(spark):
    draw = np.random.default_rng(2)
    values = list(10 + draw.standard_normal(120))
    cut = START + dt.timedelta(days=80)
    forecast = lambda v: {r.date: r.forecast for r in next_day_forecast(spark.createDataFrame(series("Alpha", v), SCHEMA), cut).collect()}
    before, after = forecast(values), forecast(values[:100] + [50.0] * 20)
    day = START + dt.timedelta(days=100)
    assert len(before) == 40 and all(before[d] == pytest.approx(after[d], abs=1e-9) for d in before if d <= day)
    assert before[day + dt.timedelta(days=1)] != pytest.approx(after[day + dt.timedelta(days=1)], abs=1)


def test_short_and_gappy_series(spark):
    cut = START + dt.timedelta(days=5)
    rows = series("New", [3.0], first=9) + series("Gap", [1.0, None, 2.0, None, 5.0, None, 7.0]) + series("Old", [1.0])
    found = {(r.city, r.date.day): r for r in next_day_forecast(spark.createDataFrame(rows, SCHEMA), cut).collect()}
    # No day follows another, so nothing is learned and today's value is the forecast.
    assert {k: (r.forecast, r.actual) for k, r in found.items()} == {("New", 11): (3.0, None), ("Gap", 8): (7.0, None)}
    assert next_day_forecast(spark.createDataFrame([], SCHEMA), cut).collect() == []
