"""Versions, percentiles and subtotals against plain loops and SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from skyledger.operators.feed import accepted_rows
from skyledger.operators.reports import climate_subtotals, daily_sketches, percentiles
from skyledger.operators.versions import as_of
from skyledger.plans import history, weather
from skyledger.plans.history_sql import CLIMATE_SUBTOTALS_SQL
from skyledger.schemas import API_MEASURES, MEASURE_RENAMES
from skyledger.sources.tables import read_observations
from tests.conftest import assert_same_rows, duck

READINGS = list(MEASURE_RENAMES.values())


def replayed(rows):
    """City, country, time and readings after each row in turn."""
    known = {}
    seen = set()
    for r in sorted(rows, key=lambda r: (r.received_at, r.seq)):
        country, readings = known.setdefault((r.city, r.time), (r.country, {}))
        if r.country == country and (r.city, r.time, r.received_at) not in seen:
            seen.add((r.city, r.time, r.received_at))
            readings |= {m: r[m] for m in API_MEASURES if r[m] is not None}
    return {(*key, country, *(readings.get(m) for m in API_MEASURES)) for key, (country, readings) in known.items()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_any_past_moment_equals_a_replay(spark, sf_dir, table):
    folder = sf_dir.replace("sf0.01", table)
    versions = history.hourly_reading_history(spark, folder).cache()
    rows = accepted_rows(read_observations(spark, folder)).collect()
    moments = sorted({r.received_at for r in rows})
    for moment in [moments[0], *moments[1 :: max(1, len(moments) // 4)], moments[-1]]:
        found = {(r.city, r.time, r.country, *(r[c] for c in READINGS)) for r in as_of(versions, moment).collect()}
        assert found == replayed([r for r in rows if r.received_at <= moment])
    by_hour = defaultdict(list)
    for r in versions.collect():
        by_hour[r.city, r.time].append(r)
    for found in by_hour.values():
        found.sort(key=lambda r: r.valid_from)
        assert [r.valid_to for r in found] == [*(r.valid_from for r in found[1:]), None]
        assert all([a[c] for c in READINGS] != [b[c] for c in READINGS] for a, b in zip(found, found[1:]))
    assert len(by_hour) == weather.enrich_hourly(spark, folder).count() < versions.count()


def _in_range(values, result, share):
    below, to = sum(v < result for v in values) / len(values), sum(v <= result for v in values) / len(values)
    return below <= share + 0.01 and to >= share - 0.01 and min(values) <= result <= max(values)


def test_percentiles_of_months_and_other_periods(spark, sf_dir):
    hours = weather.enrich_hourly(spark, sf_dir).where("temperature_celsius is not null").cache()
    values = defaultdict(list)
    for r in hours.select("city", "year", "month", "temperature_celsius").collect():
        values[r.city, r.year, r.month].append(r.temperature_celsius)
    found = history.temperature_percentiles(spark, sf_dir).collect()
    assert {(r.city, r.year, r.month): r.hours for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = values[r.city, r.year, r.month]
        assert all(_in_range(own, r[c], q) for c, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))) and r.p05 <= r.p50 <= r.p95
    # One long period over all cities, from summaries that two loads left for the same dates.
    sketches = daily_sketches(hours.where("hour < 9")).union(daily_sketches(hours.where("hour >= 9")))
    row = percentiles(sketches, [], [1, 50, 99]).first()
    every = [v for own in values.values() for v in own]
    assert row.hours == len(every) and all(_in_range(every, row[f"p{p:02}"], p / 100) for p in (1, 50, 99))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_climate_subtotals(spark, sf_dir, table):
    folder = sf_dir.replace("sf0.01", table)
    found = history.climate_subtotals(spark, folder)
    rel = duck(folder).sql(CLIMATE_SUBTOTALS_SQL)
    assert found.columns == rel.columns
    assert_same_rows(found, [dict(zip(rel.columns, r)) for r in rel.fetchall()], found.columns)
    assert climate_subtotals(weather.hourly(spark, folder).where("false")).collect() == []
    days = {r.level: r.n for r in found.groupBy("level").agg({"days": "sum"}).toDF("level", "n").collect()}
    assert len(days) == 5 and len(set(days.values())) == 1
