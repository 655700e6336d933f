"""Operator edge cases on small rows built here; expected values worked by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions import date_window, precipitation_category, wind_category
from skyledger.operators import daily as D
from skyledger.operators import reports as R
from skyledger.operators.enrich import enrich
from skyledger.operators.feed import nan_as_null
from skyledger.operators.keyed import first_new_per_hour, first_per_key, insert_if_absent, upsert
from skyledger.operators.quality import quality_gate

NAN = float("nan")


def test_wind_class_edges(spark):
    vals = [-1.0, 0.0, 5.0, 5.1, 20.0, 40.0, 60.0, 60.1, None, NAN]
    df = spark.createDataFrame([(v,) for v in vals], "w double")
    got = [r[0] for r in df.select(wind_category("w")).collect()]
    assert got == [None, None, "Calm", "Light", "Light", "Moderate", "Strong", "Storm", None, None]


def test_precipitation_class_edges(spark):
    vals = [-0.1, -0.05, 0.0, 2.5, 7.5, 50.0, 50.1]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(precipitation_category("p")).collect()]
    assert got == [None, "None", "None", "Light", "Moderate", "Heavy", "Extreme"]


def sample_hours(spark):
    """Five made-up hours of a stormy winter Tuesday."""
    df = spark.createDataFrame(
        [
            (3, -4.0, 90.0, 0.0, 2.0, 1000.0, 100.0),
            (7, -1.0, 85.0, 1.0, 18.0, 1001.0, 80.0),
            (13, 5.0, 60.0, 8.0, 35.0, 1003.0, 40.0),
            (20, 2.0, 70.0, 0.0, 6.0, 1004.0, 20.0),
            (23, -2.0, 95.0, 0.0, 75.0, 1002.0, 60.0),
        ],
        "hour int, temperature_2m double, relative_humidity_2m double, precipitation double, "
        "wind_speed_10m double, pressure_msl double, cloud_cover double",
    )
    place = {"city": "Tarnholm", "country": "Vesteria", "latitude": 61.5, "longitude": -7.25, "elevation": 8.0}
    df = df.withColumns({k: F.lit(v) for k, v in place.items()})
    return df.withColumn("time", F.expr("timestamp_ntz '2026-02-10 00:00:00' + make_interval(0, 0, 0, 0, hour)")).drop("hour")


def test_enrich_sample(spark):
    out = enrich(sample_hours(spark)).orderBy("time").collect()
    assert [r.temperature_fahrenheit for r in out] == [24.8, 30.2, 41.0, 35.6, 28.4]
    assert [r.is_daytime for r in out] == [False, True, True, True, False]
    assert [r.wind_category for r in out] == ["Calm", "Light", "Moderate", "Light", "Storm"]
    assert [r.precipitation_category for r in out] == ["None", "Light", "Heavy", "None", "None"]
    assert {r.day_of_week for r in out} == {"Tuesday"}
    assert [r.hour for r in out] == [3, 7, 13, 20, 23]
    assert {(r.date, r.month, r.year) for r in out} == {(dt.date(2026, 2, 10), 2, 2026)}


def test_daily_summary_sample(spark):
    r = D.daily_summary(enrich(sample_hours(spark))).first()
    assert (r.avg_temperature, r.min_temperature, r.max_temperature) == (0.0, -4.0, 5.0)
    assert (r.avg_humidity, r.total_precipitation, r.max_wind_speed) == (80.0, 9.0, 75.0)
    assert (r.avg_pressure, r.avg_cloud_cover, r.daytime_avg_temp, r.nighttime_avg_temp) == (1002.0, 60.0, 2.0, -3.0)
    assert math.isclose(r.avg_wind_speed, 27.2)


def test_correlation_with_itself_is_exactly_one(spark):
    df = spark.range(1000).select((F.rand(3) * 40).alias("a"), (F.rand(4) + 1000).alias("b"), F.lit(2.0).alias("flat"))
    got = {(r.row_measure, r.col_measure): r["corr"] for r in R.correlation_matrix(df, {c: c for c in df.columns}).collect()}
    assert got["a", "a"] == 1.0 and got["b", "b"] == 1.0 and got["flat", "flat"] is None
    assert got["a", "b"] == got["b", "a"] and abs(got["a", "b"]) < 0.2 and len(got) == 9


def test_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    placed = R.global_position(spark.range(200_000).select(F.xxhash64("id").alias("v")), [F.col("v").asc()])
    got = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (200_000, 1, 200_000)


def test_missing_reading_keeps_rows(spark):
    df = spark.createDataFrame(
        [(h, t) for h, t in zip(range(4), [10.0, NAN, None, 20.0])], "h int, temperature_2m double"
    )
    clean = nan_as_null(df)
    assert clean.count() == 4
    assert clean.agg(F.avg("temperature_2m")).first()[0] == 15.0


def test_daytime_edges(spark):
    df = spark.createDataFrame([(f"2026-06-01 {h:02d}:00:00",) for h in (5, 6, 21, 22)], "t string")
    df = df.withColumn("time", F.col("t").cast("timestamp_ntz"))
    base = sample_hours(spark).drop("time").limit(1).crossJoin(df.select("time"))
    got = [r.is_daytime for r in enrich(base).orderBy("time").collect()]
    assert got == [False, True, True, False]


def test_first_write_wins(spark):
    target = spark.createDataFrame([("a", 1, 0)], "k string, v int, arrival int")
    batch = spark.createDataFrame([("a", 2, 1), ("b", 3, 2), ("b", 4, 3)], "k string, v int, arrival int")
    new = insert_if_absent(batch, target, ["k"], ["arrival"])
    assert [(r.k, r.v) for r in new.collect()] == [("b", 3)]
    stored = target.unionByName(new)
    assert insert_if_absent(batch, stored, ["k"], ["arrival"]).count() == 0
    assert insert_if_absent(batch.limit(0), stored, ["k"], ["arrival"]).count() == 0


def test_new_hours_are_found_in_one_shuffle(spark):
    batch = spark.sql("""SELECT city, timestamp_ntz'2026-03-01 05:00:00' AS time, v, arrival
        FROM VALUES ('a', 1, 1), ('b', 2, 3), ('b', 3, 2), ('b', 3, 2) AS t(city, v, arrival)""")
    stored = batch.where("city = 'a'").select("city", "time")
    new = first_new_per_hour(batch, stored, "city", ["arrival"])
    assert new.columns == batch.columns
    assert [(r.city, r.v) for r in new.collect()] == [("b", 3)]
    assert new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
    assert first_new_per_hour(batch, None, "city", ["arrival"]).count() == 2
    assert first_new_per_hour(batch, new, "city", ["arrival"]).select("city").collect() == [("a",)]


def test_first_per_key_collapses_copies(spark):
    df = spark.createDataFrame([("a", 5, 1.0), ("a", 5, 1.0), ("a", 7, 2.0)], "k string, seq int, x double")
    assert [tuple(r) for r in first_per_key(df, ["k"], ["seq"]).collect()] == [("a", 5, 1.0)]


def test_upsert_null_overwrites_and_country_kept(spark):
    target = spark.createDataFrame([("a", "X", 1.0, None), ("b", "Y", 2.0, None)], "k string, country string, m double, ts string")
    updates = spark.createDataFrame([("a", "Z", None), ("c", "W", 3.0)], "k string, country string, m double")
    out = upsert(target, updates, ["k"], ["m"], ["country"], "ts", F.lit("now"))
    got = {r.k: (r.country, r.m, r.ts, r._change) for r in out.collect()}
    assert got == {
        "a": ("X", None, "now", "updated"),
        "b": ("Y", 2.0, None, "kept"),
        "c": ("W", 3.0, "now", "inserted"),
    }


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "city string, country string, date date, avg_temperature double")


def test_date_window(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 8), 0), (dt.date(2026, 6, 8), 1)], "a date, lag int")
    s, e = date_window(F.col("a"), F.col("lag"))
    got = [(r[0], r[1]) for r in df.select(s, e).collect()]
    assert got == [(dt.date(2026, 6, 2), dt.date(2026, 6, 8)), (dt.date(2026, 6, 1), dt.date(2026, 6, 7))]


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (9.0, None, 5.0)], "x double, y double, z double")
    out = {(r.row_measure, r.col_measure): r.corr for r in R.correlation_matrix(df, {"x": "x", "y": "y", "z": "z"}).collect()}
    assert len(out) == 9
    assert math.isclose(out[("x", "y")], 1.0) and math.isclose(out[("y", "x")], 1.0)
    assert out[("x", "z")] is None and out[("z", "z")] is None
    assert math.isclose(out[("x", "x")], 1.0)


def test_class_pivot_zero_filled(spark):
    df = spark.createDataFrame([("c", "Calm"), ("c", None)], "city string, wind_category string")
    r = R.wind_distribution(df).first()
    assert (r.calm, r.light, r.moderate, r.strong, r.storm) == (1, 0, 0, 0, 0)


def test_quality_gate_raises_on_empty(spark):
    hourly = spark.createDataFrame([], "city string")
    daily = spark.createDataFrame([("a",)], "city string")
    with pytest.raises(ValueError, match="hourly_rows"):
        quality_gate(hourly, daily)
    ok = quality_gate(spark.createDataFrame([("a",), ("b",)], "city string"), daily).first()
    assert tuple(ok) == (2, 1, 2)


def test_global_position_matches_sorting(spark):
    import random

    rng = random.Random(7)
    rows = [(f"c{i:04d}", rng.choice([None, *range(40)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "city string, v int").repartition(13)
    got = {r.city: r.position for r in R.global_position(df, [F.col("v").desc_nulls_last(), F.col("city")]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {c: i + 1 for i, (c, _) in enumerate(want)}


def test_include_lowest_closes_the_first_class(spark):
    df = spark.createDataFrame([(0.0,), (-0.1,), (5.0,)], "w double")
    got = [r[0] for r in df.select(wind_category("w", include_lowest=True)).collect()]
    assert got == ["Calm", None, "Calm"]
