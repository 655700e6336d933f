"""Loads, merges, round trips and streams on a small feed built here.

The feed is made up for the tests: three places, three daily batches that
overlap, re-send hours, revise one reading and carry a repeated local hour.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import daily as D
from skyledger.plans.hourly import HourlyStore, load_feed, stored_hours
from skyledger.plans.load import DailyTable, load_job, upsert_daily
from skyledger.schemas import HOURLY_COLUMNS, OBSERVATION_SCHEMA
from skyledger.sources import csv_batches
from skyledger.streaming.hourly import run_hourly_stream

UTC = dt.timezone.utc


def feed_rows():
    rows = []
    seq = 0
    for b, batch in enumerate([dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)]):
        received = dt.datetime(batch.year, batch.month, batch.day, 1, 0, tzinfo=UTC)
        for city, country in [("Alpha", "A"), ("Beta ", "B"), ("beta", "B")]:
            for h in range(b * 6, b * 6 + 12):  # overlapping 12-hour windows
                seq += 1
                t = dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
                temp = float(h) + (0.5 if b == 2 else 0.0)  # later deliveries revise
                rows.append((seq, batch, received, city, country, 45.0, 19.0, None, t,
                             temp, 50.0, 0.0 if h % 3 else 2.5, 5.0 * (h % 13), 1010.0, None))
    # a repeated wall-clock hour inside one delivery, and an unusable row
    rows.append((seq + 1, dt.date(2026, 3, 4), rows[-1][2], "Alpha", "A", 45.0, 19.0, None,
                 dt.datetime(2026, 3, 1, 2), 99.0, None, None, None, None, None))
    rows.append((seq + 2, dt.date(2026, 3, 4), rows[-1][2], None, "A", 45.0, 19.0, None,
                 dt.datetime(2026, 3, 1, 3), float("nan"), None, None, None, None, None))
    return rows


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(feed_rows(), OBSERVATION_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*HOURLY_COLUMNS).collect())


def _root(spark, name):
    from skyledger.session import new_workspace

    return new_workspace(spark, name)


def test_batch_by_batch_equals_all_at_once(spark, feed):
    one = HourlyStore(spark, _root(spark, "one"))
    load_feed(one, feed, batches_per_load=1)
    assert len(one.committed_ids()) == 3
    assert _rows(one.hourly()) == _rows(stored_hours(feed))
    assert one.hourly().count() == 3 * 24
    assert load_feed(one, feed, batches_per_load=1) == []  # all committed: nothing to redo


def test_load_reads_only_the_stored_dates_that_it_may_repeat(spark, feed):
    store = HourlyStore(spark, _root(spark, "near"))
    later = feed.withColumn("time", F.expr("time + interval 3 days"))
    store.write_load(feed, "first")
    store.write_load(later, "later")
    files = store.stored_near(later, "new").inputFiles()
    assert files and all("load_id=later/date=2026-03-0" in f for f in files)
    assert store.stored_near(later, "later") is None
    assert store.write_load(feed.unionByName(later), "again").rows_inserted == 0


def test_restart_after_partial_load(spark, feed):
    store = HourlyStore(spark, _root(spark, "resume"))
    load_feed(store, feed.filter(F.col("batch_date") < dt.date(2026, 3, 3)), batches_per_load=1)
    # stopped inside the second load: part of it written, never committed
    part = feed.filter((F.col("batch_date") == dt.date(2026, 3, 3)) & (F.col("city") == "Alpha"))
    store.write_load(part, "20260303-20260303", visible=False)
    assert store.hourly().count() == 3 * 12  # uncommitted rows are invisible
    load_feed(store, feed, batches_per_load=1)
    final = store.hourly()
    assert final.groupBy("city", "time").count().filter("count > 1").count() == 0
    assert _rows(final) == _rows(stored_hours(feed))


def test_stop_before_the_commit_leaves_both_tables_short(spark, feed):
    store = HourlyStore(spark, _root(spark, "raw"))
    store.write_load(feed, "first", visible=False, raw=True)
    assert store.hourly().isEmpty() and store.raw_table().isEmpty()
    store.write_load(feed, "second", raw=True)
    assert store.hourly().count() == store.raw_table().count() == 72
    store.rewrite(store.hourly(), store.committed_ids())
    assert store.hourly().count() == store.raw_table().count() == 72


def test_batch_delivered_late_is_loaded(spark, feed):
    store = HourlyStore(spark, _root(spark, "late"))
    middle = F.col("batch_date") == dt.date(2026, 3, 3)
    load_feed(store, feed.filter(~middle))
    assert [r.load_id for r in load_feed(store, feed)] == ["20260303-20260303"]
    assert store.hourly().select("city", "time").exceptAll(stored_hours(feed).select("city", "time")).isEmpty()
    assert store.hourly().count() == stored_hours(feed).count()


def test_batch_delivered_in_two_parts_is_loaded_whole(spark, feed):
    store = HourlyStore(spark, _root(spark, "parts"))
    second = (F.col("batch_date") == dt.date(2026, 3, 3)) & (F.col("city") == "Alpha")
    load_feed(store, feed.filter(~second), batches_per_load=1)
    assert [r.load_id for r in load_feed(store, feed)] == ["20260303-20260303-2"]
    assert store.hourly().count() == stored_hours(feed).count()
    assert load_feed(store, feed) == []
    # the second part may also come without the first
    alone = HourlyStore(spark, _root(spark, "alone"))
    load_feed(alone, feed.filter(~second))
    load_feed(alone, feed.filter(second))
    assert alone.hourly().count() == stored_hours(feed).count()


def test_first_delivery_kept_over_revision(spark, feed):
    h = stored_hours(feed).filter((F.col("city") == "Alpha") & (F.col("time") == dt.datetime(2026, 3, 1, 13)))
    assert h.first().temperature_celsius == 13.0  # batch 2's copy, not batch 3's revision


def test_load_job_twice_changes_nothing(spark, feed):
    root = _root(spark, "loadjob")
    store, table = HourlyStore(spark, f"{root}/h"), DailyTable(spark, f"{root}/d")
    stored = spark.createDataFrame(
        [("Alpha", "OLD", dt.date(2026, 3, 1)) + (1.0,) * 11 + (dt.datetime(2026, 1, 1),),
         ("Gamma", "G", dt.date(2026, 1, 1)) + (2.0,) * 11 + (dt.datetime(2026, 1, 1),)],
        table.read().schema,
    )
    first = {r.table_name: r for r in load_job(store, table, feed, stored).collect()}
    assert first["weather_hourly"].rows_inserted == 72
    assert first["daily_weather_summary"].rows_updated == 1  # Alpha on March 1
    # all 24 hours fall on March 1: three place-days, plus Gamma kept as stored
    assert first["daily_weather_summary"].rows_inserted == 2
    assert first["daily_weather_summary"].rows_total == 3 + 1
    merged = {(r.city, r.date): r for r in table.read().collect()}
    assert merged[("Alpha", dt.date(2026, 3, 1))].country == "OLD"
    second = {r.table_name: r for r in load_job(store, table, feed, stored).collect()}
    assert second["weather_hourly"].rows_inserted == 0 and second["raw_weather"].rows_total == 72
    assert second["daily_weather_summary"].rows_inserted == 0
    assert second["daily_weather_summary"].rows_updated == 3
    assert second["daily_weather_summary"].rows_total == 4


def test_upsert_rejects_key_with_two_countries(spark):
    table = DailyTable(spark, _root(spark, "dupes"))
    table.ensure()
    from skyledger.schemas import DAILY_MEASURES

    ddl = "city string, country string, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES)
    d = dt.date(2026, 3, 1)
    updates = spark.createDataFrame([("X", "A", d) + (1.0,) * 11, ("X", "B", d) + (2.0,) * 11,
                                     ("Y", "A", d) + (3.0,) * 11], ddl)
    result = upsert_daily(table, updates)
    assert [r.city for r in result.table.collect()] == ["Y"]
    assert [(r.city, r.countries) for r in result.rejected.collect()] == [("X", ["A", "B"])]
    # The report stays with the table.
    last = table.merges().orderBy(F.desc("epoch")).first()
    assert (last.days_inserted, last.days_updated, last.days_rejected) == (1, 0, 1)
    assert [r.city for r in table.rejected(last.epoch).collect()] == ["X"]


def test_csv_batches_round_trip(spark, feed):
    from skyledger.operators.enrich import enrich
    from skyledger.operators.feed import nan_as_null

    rows = enrich(nan_as_null(feed), keep=["seq", "batch_date"])
    path = f"{_root(spark, 'csv')}/batches"
    with pytest.raises(FileNotFoundError):
        csv_batches.read_latest_batch(spark, path, csv_batches.batch_file_schema())
    csv_batches.write_batches(rows, path)
    schema = csv_batches.batch_file_schema([T.StructField("seq", T.LongType())])
    back = csv_batches.read_latest_batch(spark, path, schema).select(*rows.columns)
    want = rows.filter(F.col("batch_date") == dt.date(2026, 3, 4))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    labels = {r.precipitation_category for r in back.collect()}
    assert "None" in labels and None in labels  # the text label and a NULL stay distinct
    assert "Beta " in {r.city for r in back.collect()}  # trailing space kept


def test_csv_batches_are_compressed(spark):
    path = f"{_root(spark, 'csv')}/batches"
    rows = spark.range(0, 50_000, 1, 1).selectExpr("id AS seq", "DATE'2026-01-01' AS batch_date", "'Valmora' AS city")
    csv_batches.write_batches(rows, path)
    files = [f for f in Path(path.removeprefix("file:"), "batch_date=2026-01-01").iterdir() if f.name.startswith("part-")]
    assert 0 < sum(f.stat().st_size for f in files) < 50_000 * len("10000,Valmora\n") / 2


def test_csv_keeps_odd_text(spark):
    # Names made up to hold what CSV files use themselves.
    names = ["", None, "a\nb", "\r\n", "\\n", "\\N", "\\-", 'say "x"', '"', ",", " x ", "\t", "#c", "é\u2028"]
    rows = [(k, dt.date(2026, 1, 1), name, None if name is None else float(k)) for k, name in enumerate(names)]
    path = f"{_root(spark, 'csv')}/batches"
    csv_batches.write_batches(spark.createDataFrame(rows, "seq int, batch_date date, city string, value double"), path)
    schema = T.StructType([T.StructField("seq", T.IntegerType()), T.StructField("city", T.StringType()), T.StructField("value", T.DoubleType())])
    back = csv_batches.read_latest_batch(spark, path, schema).select("seq", "batch_date", "city", "value")
    assert sorted(map(tuple, back.collect())) == rows


def test_stream_in_several_batches_with_restart(spark, feed, tmp_path):
    root = _root(spark, "stream")
    src = str(tmp_path / "source")
    for b in sorted({r.batch_date for r in feed.select("batch_date").collect()}):
        feed.filter(F.col("batch_date") == b).coalesce(1).write.parquet(f"{src}/batch={b}")
    # First run sees two batch folders, the restart the third as well.
    import glob
    import os

    files = sorted(glob.glob(f"{src}/*/*.parquet"))
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for i, f in enumerate(files[:2]):
        os.link(f, f"{flat}/part-{i}.parquet")
    sink = run_hourly_stream(spark, flat, f"{root}/out", daily=True, analytics=True, files_per_batch=1)
    os.link(files[2], f"{flat}/part-2.parquet")
    sink = run_hourly_stream(spark, flat, f"{root}/out", daily=True, analytics=True, files_per_batch=1)
    assert len(sink.store.committed_ids()) == 3
    assert _rows(sink.store.hourly()) == _rows(stored_hours(feed))
    want = D.daily_summary(stored_hours(feed))
    got = sink.daily.read().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sink.analytics().count() == want.count()


def test_upsert_rewrites_only_touched_months(spark):
    from skyledger.schemas import DAILY_MEASURES

    table = DailyTable(spark, _root(spark, "months"))
    ddl = "city string, country string, date date, " + ", ".join(f"{m} double" for m in DAILY_MEASURES)
    stamp = dt.datetime(2026, 1, 1)
    seed = spark.createDataFrame(
        [("A", "X", dt.date(2026, m, 1)) + (float(m),) * 11 + (stamp,) for m in (1, 2, 3)],
        ddl + ", computed_at timestamp_ntz",
    )
    table.ensure(seed)
    assert table.layout() == {"2026-01": 0, "2026-02": 0, "2026-03": 0}
    updates = spark.createDataFrame([("A", "Y", dt.date(2026, 2, 1)) + (9.0,) * 11,
                                     ("B", "Z", dt.date(2026, 2, 2)) + (8.0,) * 11], ddl)
    result = upsert_daily(table, updates)
    assert (result.inserted, result.updated) == (1, 1)
    assert table.layout() == {"2026-01": 0, "2026-02": 1, "2026-03": 0}
    rows = {(r.city, r.date): r for r in table.read().collect()}
    assert len(rows) == 4
    assert rows[("A", dt.date(2026, 2, 1))].country == "X" and rows[("A", dt.date(2026, 2, 1))].avg_temperature == 9.0
    assert rows[("A", dt.date(2026, 1, 1))].computed_at == stamp


def test_compaction_keeps_the_table(spark, feed):
    table = DailyTable(spark, _root(spark, "compact"))
    table.ensure()
    upsert_daily(table, D.daily_summary(stored_hours(feed)))
    before = sorted(map(tuple, table.read().collect()))
    e = table.compact()
    assert table.committed_epochs() == [e]
    assert sorted(map(tuple, table.read().collect())) == before
