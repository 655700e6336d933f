"""Streaming queries over a table that is a folder of several part files."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.plans import storage, streams, weather


def _folder(spark, small_dir, tmp_path, *tables):
    for name in tables:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _same(a, b):
    b = b.select(*a.columns)
    round_ = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert round_(a).exceptAll(round_(b)).isEmpty() and round_(b).exceptAll(round_(a)).isEmpty() and not a.isEmpty()


def test_hourly_daily_and_analytics_streams(spark, small_dir, tmp_path):
    tables = _folder(spark, small_dir, tmp_path, "observations")
    _same(streams.streaming_hourly_load(spark, tables), weather.enrich_hourly(spark, tables))
    _same(streams.streaming_daily_summary(spark, tables), weather.daily_summary(spark, tables))
    _same(streams.streaming_city_analytics(spark, tables), storage.city_analytics(spark, tables))
