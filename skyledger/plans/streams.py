"""Named streaming queries: drain a table folder as a stream, return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.plans import payloads as PL
from skyledger.schemas import ANALYTICS_COLUMNS, DAILY_COLUMNS, HOURLY_COLUMNS, HOURLY_SCHEMA, OBSERVATION_SCHEMA
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table
from skyledger.streaming.hourly import run_hourly_stream
from skyledger.streaming.payloads import run_payload_stream
from skyledger.streaming.requests import watch_replies
from skyledger.streaming.silences import watch_silences


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def streaming_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "streaming_hourly_load")
    sink = run_hourly_stream(spark, _table(tables_dir, "observations"), root)
    return sink.store.hourly().select(*HOURLY_COLUMNS)


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "streaming_daily_summary")
    sink = run_hourly_stream(spark, _table(tables_dir, "observations"), root, daily=True)
    return sink.daily.read().select(*DAILY_COLUMNS)


def streaming_city_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "streaming_city_analytics")
    sink = run_hourly_stream(spark, _table(tables_dir, "observations"), root, analytics=True)
    if (found := sink.analytics()) is not None:
        return found.select(*ANALYTICS_COLUMNS)
    # No batch stored an hour: the table was never written.
    fields = {f.name: f for f in HOURLY_SCHEMA.fields}
    empty = T.StructType(
        [fields["city"], fields["country"], fields["date"]]
        + [T.StructField(c, T.DoubleType()) for c in ("avg_temperature", "rolling_avg_7d")]
        + [T.StructField("temperature_rank", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in ("city_mean_temp", "city_stddev_temp")]
        + [T.StructField("is_anomaly", T.BooleanType())]
    )
    return spark.createDataFrame([], empty)


FLAT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
    + [f for f in OBSERVATION_SCHEMA.fields if f.name in PL.FLAT_COLUMNS]
    + [T.StructField("epoch", T.LongType())]
)


def streaming_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "streaming_payload_ingest")
    sink = run_payload_stream(
        spark,
        _table(tables_dir, "responses"),
        read_table(spark, tables_dir, "locations"),
        root,
        PL.checked_responses,
        PL.flatten_checked,
    )
    return sink.read(spark, "flattened", FLAT_SCHEMA).select("response_id", "position", *PL.FLAT_COLUMNS)


def silent_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than seven days of each city, raised while the feed streams in."""
    root = new_workspace(spark, "silent_places")
    return watch_silences(spark, _table(tables_dir, "observations"), root).silences()


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned requests without a usable reply 15 minutes into their run; at the end of the streams every run's time is up."""
    root = new_workspace(spark, "unanswered_requests")
    runs, replies = _table(tables_dir, "fetch_runs"), _table(tables_dir, "responses")
    monitor = watch_replies(spark, runs, replies, read_table(spark, tables_dir, "locations"), root)
    monitor.judge()
    return monitor.report.read()
