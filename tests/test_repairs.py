"""Repairs, compaction, backfill plans and drift of the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import storage
from skyledger.plans import storage_sql as S
from skyledger.plans.hourly import HourlyStore, load_feed
from skyledger.plans.load import DailyTable
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.session import new_workspace
from tests.conftest import assert_same_rows, data_root, duck

CASES = {
    "compact_hourly_store": (storage.compact_hourly_store, S.COMPACT_HOURLY_STORE_SQL),
    "daily_summary_drift": (storage.daily_summary_drift, S.DAILY_SUMMARY_DRIFT_SQL),
    "backfill_requests": (storage.backfill_requests, S.BACKFILL_REQUESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    query, sql = CASES[name]
    got = query(spark, f"{data_root()}/{folder}")
    rel = duck(f"{data_root()}/{folder}").sql(sql)
    assert sorted(got.columns) == sorted(rel.columns)
    assert_same_rows(got, [dict(zip(rel.columns, r)) for r in rel.fetchall()], got.columns)


def _feed(spark, rows):
    """Made-up deliveries: (seq, day of the batch, hour, temperature, humidity, country)."""
    return spark.createDataFrame(
        [
            (seq, dt.date(2025, 3, day), dt.datetime(2025, 3, day, 12), "Aldmoor", country, 1.0, 2.0, 3.0,
             dt.datetime(2025, 3, 1, hour), temperature, humidity, None, None, None, None)
            for seq, day, hour, temperature, humidity, country in rows
        ],
        OBSERVATION_SCHEMA,
    )


def test_repair_fills_each_reading_from_its_earliest_delivery(spark):
    feed = _feed(spark, [
        (1, 1, 5, None, None, "A"), (2, 2, 5, None, 40.0, "A"), (3, 3, 5, 7.0, 41.0, "A"), (4, 1, 6, 1.0, 50.0, "A"),
        (5, 2, 6, 2.0, 51.0, "A"), (6, 1, 7, None, 60.0, "A"), (7, 2, 7, 9.0, 61.0, "B"),
    ])
    root = new_workspace(spark, "repair")
    store, table = HourlyStore(spark, f"{root}/hourly"), DailyTable(spark, f"{root}/daily")
    load_feed(store, feed)
    table.ensure()
    repaired = storage.repair_hours(store, table, feed)
    want = [(5, 7.0, 40.0, 2), (6, 1.0, 50.0, 0), (7, None, 60.0, 0)]
    columns = ["hour", "temperature_celsius", "humidity_percent"]
    assert [tuple(r) for r in repaired.select(*columns, "filled").orderBy("hour").collect()] == want
    assert [tuple(r) for r in store.hourly().select(*columns).orderBy("hour").collect()] == [w[:3] for w in want]
    assert table.read().first().avg_temperature == 4.0
    assert storage.repair_hours(store, table, feed).agg(F.sum("filled")).first()[0] == 0


def test_compaction_keeps_rows_stamps_and_late_batches(spark):
    feed = _feed(spark, [(k, k, k, float(k), None, "A") for k in range(1, 7)])
    store = HourlyStore(spark, new_workspace(spark, "compact"))
    load_feed(store, feed.where("seq <> 3"), batches_per_load=1)
    before = sorted(map(tuple, store.hourly().collect()), key=lambda r: r[0])
    store.compact()
    ids = store.committed_ids()
    assert len(ids) == 1
    assert sorted(map(tuple, store.hourly().collect()), key=lambda r: r[0]) == before
    store.compact()
    assert store.committed_ids() == ids
    # A rewrite that stopped before its commit is not read.
    store.hourly().write.partitionBy("date").parquet(f"{store.hourly_path}/load_id=rewrite-stopped")
    assert store.hourly().count() == 5
    assert [r.rows_inserted for r in load_feed(store, feed)] == [1]
    assert store.hourly().count() == 6
