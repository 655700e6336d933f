"""Property tests: results equal a brute-force computation, whatever the partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import wind_category
from skyledger.operators.keyed import first_per_key
from skyledger.operators.reports import correlation_matrix

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "A", "a "]),
        st.integers(0, 5),
        st.integers(0, 50),
        st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)),
    ),
    min_size=0,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 7))
def test_first_per_key_is_brute_force_min(spark, rows, parts):
    # (key, hour) is the key; (arrival, value) orders; exact ties keep either copy.
    df = spark.createDataFrame(rows, "k string, h int, arrival int, v double").repartition(parts)
    got = sorted(tuple(r) for r in first_per_key(df, ["k", "h"], ["arrival"]).collect())
    best = {}
    for k, h, a, v in rows:
        cur = best.get((k, h))
        cand = (a, v is not None, v if v is not None else 0.0)
        if cur is None or cand < (cur[2], cur[3] is not None, cur[3] if cur[3] is not None else 0.0):
            best[(k, h)] = (k, h, a, v)
    assert got == sorted(best.values())


@SETTINGS
@given(vals=st.lists(st.one_of(st.none(), st.floats(-10, 100, allow_nan=False)), max_size=30))
def test_wind_class_matches_half_open_rule(spark, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, w double")
    got = [r[0] for r in df.orderBy("i").select(wind_category("w")).collect()]
    edges = [(0, 5, "Calm"), (5, 20, "Light"), (20, 40, "Moderate"), (40, 60, "Strong"), (60, math.inf, "Storm")]
    want = [next((lab for lo, hi, lab in edges if v is not None and lo < v <= hi), None) for v in vals]
    assert got == want


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-20, 20)), st.one_of(st.none(), st.integers(-20, 20))),
        max_size=25,
    ),
    parts=st.integers(1, 5),
)
def test_correlation_is_pairwise_pearson(spark, pairs, parts):
    df = spark.createDataFrame(
        [(None if x is None else float(x), None if y is None else float(y)) for x, y in pairs], "x double, y double"
    ).repartition(parts)
    got = {(r.row_measure, r.col_measure): r.corr for r in correlation_matrix(df, {"x": "x", "y": "y"}).collect()}
    both = [(x, y) for x, y in pairs if x is not None and y is not None]
    n = len(both)
    want = None
    if n >= 2:
        mx, my = sum(x for x, _ in both) / n, sum(y for _, y in both) / n
        sxx = sum((x - mx) ** 2 for x, _ in both)
        syy = sum((y - my) ** 2 for _, y in both)
        sxy = sum((x - mx) * (y - my) for x, y in both)
        if sxx > 0 and syy > 0:
            want = sxy / math.sqrt(sxx * syy)
    for key in (("x", "y"), ("y", "x")):
        if want is None:
            assert got[key] is None
        else:
            assert math.isclose(got[key], want, rel_tol=1e-9, abs_tol=1e-9)
