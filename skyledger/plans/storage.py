"""Named queries that load, merge and round-trip the stored tables.

Each writes into a fresh folder under the cluster's shared checkpoint
folder and returns the stored result read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import daily as D
from skyledger.operators.analytics import city_analytics as analytics_rows
from skyledger.operators.enrich import enrich
from skyledger.operators.feed import acceptable, accepted_rows, nan_as_null
from skyledger.operators.quality import quality_gate as gate
from skyledger.operators.repairs import fill_missing_readings, missing_date_runs, summary_drift
from skyledger.plans.hourly import LINEAGE_COLUMNS, HourlyStore, as_raw, load_feed, stored_hours
from skyledger.plans.load import DailyTable, load_job as run_load_job, merge_daily, single_country_updates, stored_daily_rows, upsert_daily
from skyledger.schemas import ANALYTICS_COLUMNS, HOURLY_COLUMNS, OBSERVATION_COLUMNS, STORED_DAILY_COLUMNS
from skyledger.session import new_workspace
from skyledger.sources import csv_batches, jdbc
from skyledger.sources.tables import read_observations, read_table


def _newest_batch(feed: DataFrame):
    return feed.agg(F.max("batch_date")).first()[0]


def hourly_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole feed into a new hourly table and return its rows."""
    store = HourlyStore(spark, new_workspace(spark, "hourly_history_load"))
    load_feed(store, read_observations(spark, tables_dir))
    return store.hourly().select(*HOURLY_COLUMNS)


def insert_new_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all batches before the newest, then insert the newest one.

    Returns the rows the newest batch inserted, under the feed's columns.
    """
    feed = read_observations(spark, tables_dir)
    newest = _newest_batch(feed)
    store = HourlyStore(spark, new_workspace(spark, "insert_new_hours"))
    store.write_load(feed.filter(F.col("batch_date") < newest), "history")
    store.write_load(feed.filter(F.col("batch_date") == newest), "newest")
    return store.raw_of("newest").select(*OBSERVATION_COLUMNS)


def upsert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily summary of the stored hours into the stored daily table."""
    table = DailyTable(spark, new_workspace(spark, "upsert_daily_summary"))
    table.ensure(stored_daily_rows(read_table(spark, tables_dir, "stored_daily")))
    updates = D.daily_summary(stored_hours(read_observations(spark, tables_dir)))
    return upsert_daily(table, updates).table.select(*STORED_DAILY_COLUMNS)


def incremental_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh only the days the newest batch touched, after a full earlier load."""
    feed = read_observations(spark, tables_dir)
    newest = _newest_batch(feed)
    root = new_workspace(spark, "incremental_daily_refresh")
    store = HourlyStore(spark, f"{root}/hourly")
    table = DailyTable(spark, f"{root}/daily")
    table.ensure(stored_daily_rows(read_table(spark, tables_dir, "stored_daily")))
    store.write_load(feed.filter(F.col("batch_date") < newest), "history")
    upsert_daily(table, D.daily_summary(store.hourly()))
    store.write_load(feed.filter(F.col("batch_date") == newest), "newest")
    refresh_touched_days(store, table, store.hourly_of("newest"))
    return table.read().select(*STORED_DAILY_COLUMNS)


def refresh_touched_days(store: HourlyStore, table: DailyTable, new_rows: DataFrame):
    """Recompute the (city, country, date) groups that gained hours, and merge them.

    The semi-join on ``date`` lets the scan skip date partitions the new rows
    never touched.
    """
    keys = ["city", "country", "date"]
    touched = new_rows.select(*keys).distinct()
    hours = store.hourly().join(touched, keys, "left_semi")
    return upsert_daily(table, D.daily_summary(hours))


def compact_hourly_store(spark: SparkSession, tables_dir: str, batches_per_load: int = 60) -> DataFrame:
    """Load the feed in many loads, compact the table, and count its hours and their batches per date."""
    store = HourlyStore(spark, new_workspace(spark, "compact_hourly_store"))
    load_feed(store, read_observations(spark, tables_dir), batches_per_load)
    store.compact()
    return store.hourly().groupBy("date").agg(F.count("*").alias("rows"), F.count_distinct("batch_date").alias("loads"))


def repair_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the missing readings of stored hours from later deliveries, and refresh the days that gained any."""
    feed = read_observations(spark, tables_dir)
    root = new_workspace(spark, "repair_missing_readings")
    store = HourlyStore(spark, f"{root}/hourly")
    table = DailyTable(spark, f"{root}/daily")
    load_feed(store, feed)
    table.ensure()
    upsert_daily(table, D.daily_summary(store.hourly()))
    return repair_hours(store, table, feed).select(*HOURLY_COLUMNS, "filled")


def repair_hours(store: HourlyStore, table: DailyTable, feed: DataFrame) -> DataFrame:
    """Write the repaired hours back to both stored tables; the hours, with ``filled``."""
    mended = fill_missing_readings(as_raw(store.hourly()), accepted_rows(feed))
    rows = enrich(mended.withColumnRenamed("ingested_at", "loaded_at"), keep=[*LINEAGE_COLUMNS, "loaded_at", "filled"])
    repaired = store.spark.read.parquet(store.rewrite(rows, store.committed_ids()))
    refresh_touched_days(store, table, repaired.where("filled > 0"))
    return repaired


def daily_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily values that the next upsert of the stored hours' summary will change."""
    updates, _ = single_country_updates(D.daily_summary(stored_hours(read_observations(spark, tables_dir))))
    return summary_drift(stored_daily_rows(read_table(spark, tables_dir, "stored_daily")), updates)


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that would fill the dates without stored hours, one per location and run of dates.

    Every accepted (city, time) has a stored hour, so the dates come from the feed
    without finding first deliveries.
    """
    days = accepted_rows(read_observations(spark, tables_dir)).select("city", F.to_date("time").alias("date")).distinct()
    places = read_table(spark, tables_dir, "locations").where(acceptable(["name", "country"], ["name", "country"]))
    return missing_date_runs(places, days).select(
        "location_id", "city", "country", "latitude", "longitude", "start_date", "end_date", "days"
    )


def load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "load_job")
    store = HourlyStore(spark, f"{root}/hourly")
    table = DailyTable(spark, f"{root}/daily")
    return run_load_job(
        store, table, read_observations(spark, tables_dir), read_table(spark, tables_dir, "stored_daily")
    )


def idempotent_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load job twice on the same input; report the second run."""
    root = new_workspace(spark, "idempotent_reload")
    store = HourlyStore(spark, f"{root}/hourly")
    table = DailyTable(spark, f"{root}/daily")
    feed = read_observations(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_daily")
    run_load_job(store, table, feed, stored).collect()
    second = run_load_job(store, table, feed, stored)
    return spark.createDataFrame(second.collect(), second.schema)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate on the stored hourly table and the merged daily table."""
    hourly = stored_hours(read_observations(spark, tables_dir))
    merged, _ = merge_daily(
        read_table(spark, tables_dir, "stored_daily"), D.daily_summary(hourly), F.localtimestamp()
    )
    return gate(hourly, merged)


def write_city_analytics(analytics: DataFrame, path: str) -> int:
    """Overwrite the analytics table with exactly its nine columns; row count."""
    analytics.select(*ANALYTICS_COLUMNS).write.mode("overwrite").parquet(path)
    return analytics.sparkSession.read.parquet(path).count()


def city_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: daily means with rolling mean, rank, baseline and anomaly flag."""
    path = f"{new_workspace(spark, 'city_analytics')}/spark_city_analytics"
    hourly = stored_hours(read_observations(spark, tables_dir), ["temperature_2m"])
    write_city_analytics(analytics_rows(D.daily_mean(hourly)), path)
    return spark.read.parquet(path)


def latest_batch_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every feed row enriched as CSV batches; read the newest back."""
    path = f"{new_workspace(spark, 'latest_batch_roundtrip')}/hourly_csv"
    # The write needs rows in the order of their batches; sorted before they gain columns, they take less room.
    feed = read_observations(spark, tables_dir).drop("received_at").sortWithinPartitions(csv_batches.BATCH_COLUMN)
    rows = enrich(nan_as_null(feed), keep=["seq", "batch_date"])
    csv_batches.write_batches(rows, path)
    schema = csv_batches.batch_file_schema([T.StructField("seq", T.LongType())])
    back = csv_batches.read_latest_batch(spark, path, schema)
    return back.select("seq", "batch_date", *HOURLY_COLUMNS)


def jdbc_analytics_roundtrip(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Overwrite the analytics table over JDBC and read it back in parallel.

    Uses an embedded in-memory database that only this process sees.
    """
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex[:8]};create=true"
    hourly = stored_hours(read_observations(spark, tables_dir), ["temperature_2m"])
    root = new_workspace(spark, "jdbc_analytics_roundtrip")
    staged = f"{root}/analytics"
    if root.startswith(("file:", "/")):
        # The embedded database logs to the working directory unless told otherwise.
        spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{root.removeprefix('file:')}.derby.log")
    write_city_analytics(analytics_rows(D.daily_mean(hourly)), staged)
    rows = spark.read.parquet(staged)
    jdbc.overwrite_table(rows, url, "spark_city_analytics")
    lo, hi = jdbc.bounds(rows, "date")
    back = jdbc.read_table_parallel(
        spark, url, "spark_city_analytics", "date", lo, hi, partitions
    )
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in rows.schema.fields}
    return back.select(*[casts[c].alias(c) for c in ANALYTICS_COLUMNS])
