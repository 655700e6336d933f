"""Storage queries on the shared tables: merges, loads, round trips, gates."""

from __future__ import annotations

import pytest

from skyledger.plans import storage, weather
from skyledger.plans import storage_sql as S
from tests.conftest import assert_same_rows, data_root, duck


def _records(folder, sql):
    rel = duck(folder).sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module")
def upserted(spark):
    folder = f"{data_root()}/sf0.01"
    return folder, storage.upsert_daily_summary(spark, folder).cache()


def test_upsert_matches_expected_sql(upserted):
    folder, got = upserted
    want = _records(folder, S.UPSERT_DAILY_SUMMARY_SQL)
    cols = [c for c in got.columns if c != "computed_at"]
    assert_same_rows(got, want, cols)
    kept = {(r["city"], r["date"]): r["computed_at"] for r in want if r["computed_at"] is not None}
    got_kept = {(r.city, r.date): r.computed_at for r in got.collect() if (r.city, r.date) in kept}
    assert got_kept == kept  # rows without an update keep their stamp


def test_incremental_refresh_equals_full_merge(spark, upserted):
    folder, full = upserted
    inc = storage.incremental_daily_refresh(spark, folder)
    cols = [c for c in full.columns if c != "computed_at"]
    assert_same_rows(inc, [r.asDict() for r in full.collect()], cols)


def test_load_job_counts_and_rerun(spark):
    folder = f"{data_root()}/sf0.01"
    con = duck(folder)
    hours = weather.enrich_hourly(spark, folder).count()
    merged = storage.upsert_daily_summary(spark, folder).count()
    first = {r.table_name: r for r in storage.load_job(spark, folder).collect()}
    assert first["weather_hourly"].rows_inserted == hours == first["raw_weather"].rows_total
    assert first["daily_weather_summary"].rows_total == merged
    stored = con.sql("SELECT count(DISTINCT (city, date)) FROM stored_daily").fetchall()[0][0]
    d = first["daily_weather_summary"]
    assert d.rows_total == stored + d.rows_inserted
    second = {r.table_name: r for r in storage.idempotent_reload(spark, folder).collect()}
    assert second["weather_hourly"].rows_inserted == 0 and second["raw_weather"].rows_inserted == 0
    assert second["weather_hourly"].rows_total == hours
    assert second["daily_weather_summary"].rows_inserted == 0
    assert second["daily_weather_summary"].rows_total == merged
    assert second["daily_weather_summary"].rows_updated == d.rows_inserted + d.rows_updated


def test_latest_batch_round_trip(spark):
    folder = f"{data_root()}/odd"
    got = storage.latest_batch_roundtrip(spark, folder)
    assert_same_rows(got, _records(folder, S.LATEST_BATCH_SQL), got.columns)


def test_quality_gate_counts(spark):
    folder = f"{data_root()}/sf0.01"
    row = storage.quality_gate(spark, folder).first()
    assert row.hourly_rows == weather.enrich_hourly(spark, folder).count()
    assert row.cities == weather.distinct_cities(spark, folder).count()
    assert row.daily_rows == storage.upsert_daily_summary(spark, folder).count()


def test_approx_overview_close(spark):
    folder = f"{data_root()}/sf0.1"
    exact = weather.dataset_overview(spark, folder).first()
    approx = weather.approx_dataset_overview(spark, folder).first()
    assert (approx.hourly_rows, approx.daily_rows, approx.first_date, approx.last_date) == (
        exact.hourly_rows, exact.daily_rows, exact.first_date, exact.last_date)
    assert abs(approx.cities_estimate - exact.cities) <= 0.05 * exact.cities
