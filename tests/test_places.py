"""Queries by location against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.places import nearest_places, repeated_dates, steady_parts
from skyledger.plans import places
from skyledger.schemas import OBSERVATION_SCHEMA

WHEN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_rows_find_their_location(spark):
    locations = spark.createDataFrame(
        [(1, "Ålby", "A", 10.0, 20.0), (2, "Ålby", "B", 50.0, 20.0), (3, "Twin", "A", 1.0, 1.0), (4, "twin ", "A", 1.01, 1.0), (5, "x" * 101, "A", 0.0, 0.0)],
        "location_id long, name string, country string, latitude double, longitude double",
    )
    spots = [("Ålby", "A", 10.05, 20.0), (" åLBY ", None, 10.0, 20.05), ("Ålby", "A", 50.0, 19.96), ("Ålby", "A", 10.051, 20.0), ("Twin", "A", 1.0, 1.0), ("X" * 101, "A", 0.0, 0.0), (None, "A", 1.0, 1.0)]
    rows = [(k, WHEN.date(), WHEN, *spot[:2], spot[2], spot[3], None, dt.datetime(2026, 1, 1), float(k), *[math.nan] * 5) for k, spot in enumerate(spots)]
    hours, aside = places.rebuild_by_location(spark.createDataFrame(rows + rows, OBSERVATION_SCHEMA), locations)
    assert sorted((r.location_id, r.city, r.country, r.temperature_celsius, r.humidity_percent) for r in hours.collect()) == [(1, "Ålby", "A", 0.0, None), (2, "Ålby", "B", 2.0, None)]
    assert Counter((r.seq, r.reason) for r in aside.collect()) == {(3, "no_location"): 2, (4, "several_locations"): 2, (5, "name_too_long"): 2, (6, "no_location"): 2}


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def test_nearest_places_everywhere_on_earth(spark):
    draw = np.random.default_rng(3)
    at = [(90 - abs(draw.normal(0, 2)), draw.uniform(-180, 180)) for _ in range(40)]
    at += [(draw.uniform(-5, 5), (179 + draw.uniform(0, 3) + 180) % 360 - 180) for _ in range(60)] + [(12.0, 7.0)] * 8
    found = nearest_places(spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in enumerate(at)], "location_id long, latitude double, longitude double"))
    want = set()
    for k, a in enumerate(at):
        near = sorted((_km(a, b), j) for j, b in enumerate(at) if j != k and _km(a, b) <= 300)
        want |= {(k, j) for _, j in near[:5]}
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 300


def test_nearby_check_equals_plain_loops(spark, sf_dir):
    hours = places.hourly_history_by_location(spark, sf_dir)
    rows = hours.groupBy("location_id", "date").agg(F.avg("temperature_celsius").alias("v")).dropna().collect()
    daily = defaultdict(dict)
    for r in rows:
        daily[r.location_id][r.date] = r.v
    records = {r.location_id: r for r in spark.read.parquet(f"{sf_dir}/locations.parquet").collect()}
    want = {}
    for k, own in daily.items():
        spot = lambda j: (records[j].latitude, records[j].longitude)
        near = [j for d, j in sorted((_km(spot(k), spot(j)), j) for j in daily if j != k) if d <= 300][:5]
        off = defaultdict(list)
        for j in near:
            shared = [d for d in own if d in daily[j]]
            usual = sum(own[d] - daily[j][d] for d in shared) / len(shared) if shared else 0
            for d in shared:
                off[d].append(own[d] - daily[j][d] - usual)
        residuals = {d: statistics.median(x) for d, x in off.items()}
        deviation = statistics.stdev(residuals.values()) if len(residuals) > 1 else None
        for d, x in residuals.items():
            want[k, d] = (records[k].name, len(off[d]), x, deviation)
    found = {(r.location_id, r.date): r for r in places.nearby_place_check(spark, sf_dir).collect()}
    assert found.keys() == want.keys() and len(want) > 10
    for key, (name, neighbours, residual, deviation) in want.items():
        r = found[key]
        assert (r.city, r.neighbours) == (name, neighbours) and r.residual == pytest.approx(residual, abs=1e-7)
        assert r.deviation == (None if deviation is None else pytest.approx(deviation, abs=1e-7))
        assert deviation is None and r.is_suspect is None or abs(abs(residual) - 2 * deviation) < 1e-7 or r.is_suspect == (abs(residual) > 2 * deviation)
    parts = places.lasting_shifts(spark, sf_dir)
    assert parts.agg(F.sum("days")).first()[0] == len(want)


def _cuts(values, first=0, least=30):
    """Every cut tried in turn."""
    n = len(values)
    best = (10.0, None)
    for a in range(least, n - least + 1):
        spread = statistics.variance(values)
        if spread:
            score = a * (n - a) / n * (statistics.fmean(values[:a]) - statistics.fmean(values[a:])) ** 2 / spread
            best = max(best, (score, -a), key=lambda x: (round(x[0], 9), x[1] or 0))
    if best[1] is None:
        return [(first, first + n)]
    return _cuts(values[: -best[1]], first) + _cuts(values[-best[1] :], first - best[1])


@pytest.mark.parametrize("seed", range(5, 10))
def test_planted_shifts_are_found(seed):
    draw = np.random.default_rng(seed)
    noise = draw.normal(0, 1, 240)
    assert steady_parts(noise) == [(0, 240)] == _cuts(noise.tolist())
    shifted = noise + np.repeat([0, 3, 0, -2], 60)
    found = steady_parts(shifted)
    assert found == _cuts(shifted.tolist()) and len(found) == 4
    assert all(abs(a - b) <= 6 for (a, _), b in zip(found, (0, 60, 120, 180)))
    assert steady_parts(np.zeros(100)) == [(0, 100)] and steady_parts(np.repeat([0.0, 1.0], 30)) == [(0, 30), (30, 60)]
    assert steady_parts(np.repeat([0.0, 9.0], 29)) == [(0, 58)] and steady_parts(np.ones(1)) == [(0, 1)]


def test_repeated_dates_equal_a_count_of_every_date(spark, sf_dir):
    draw = np.random.default_rng(6)
    rows = [(int(k), dt.date(2026, 1, 1) + dt.timedelta(days=int(a)), dt.date(2026, 1, 1) + dt.timedelta(days=int(a + n))) for k, a, n in zip(draw.integers(0, 4, 60), draw.integers(0, 90, 60), draw.integers(0, 9, 60))]
    found = repeated_dates(spark.createDataFrame(rows, "location_id long, start_date date, end_date date")).collect()
    asked = Counter((k, a + dt.timedelta(days=d)) for k, a, b in rows for d in range((b - a).days + 1))
    covered = {(r.location_id, r.start_date + dt.timedelta(days=d)): r.requests for r in found for d in range(r.days)}
    assert covered == {key: n for key, n in asked.items() if n > 1}
    for r in found:
        assert r.end_date == r.start_date + dt.timedelta(days=r.days - 1)
        assert asked[r.location_id, r.end_date + dt.timedelta(days=1)] != r.requests != asked[r.location_id, r.start_date - dt.timedelta(days=1)]
    total = places.repeated_request_dates(spark, sf_dir).agg(F.sum(F.col("days") * (F.col("requests") - 1))).first()[0]
    pairs = spark.read.parquet(f"{sf_dir}/responses.parquet").select("run_id", "location_id").distinct().join(spark.read.parquet(f"{sf_dir}/fetch_runs.parquet"), "run_id").collect()
    asked = Counter((r.location_id, r.anchor_date - dt.timedelta(days=r.lag + d)) for r in pairs for d in range(7))
    assert total == sum(n - 1 for n in asked.values()) > 0
