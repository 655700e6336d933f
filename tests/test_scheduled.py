"""The scheduled run: its result, its second run, and a stop at each of its steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from skyledger.operators.daily import daily_mean, daily_summary
from skyledger.plans import scheduled
from skyledger.plans.scheduled import EtlTables, run_etl, scheduled_etl_run
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table
from skyledger.sources.transport import RecordedTransport
from tests.conftest import assert_same_rows


def _same(found, wanted):
    assert_same_rows(found, [r.asDict() for r in wanted.collect()], found.columns)


@pytest.fixture(scope="module")
def inputs(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    tables = [read_table(spark, folder, t) for t in ("fetch_runs", "locations", "responses", "stored_daily")]
    return folder, tables


def _run(tables, inputs, replies=None):
    runs, locations, responses, stored = inputs[1]
    return run_etl(tables, runs, locations, RecordedTransport(responses if replies is None else replies), stored)


STEPS = ["extract_to", "quarantine", "store_hours", "summarise", "commit", "quality_gate", "analyse"]


def test_failed_check_keeps_the_analytics(spark, inputs):
    tables = EtlTables(spark, new_workspace(spark, "etl"))
    # Made-up replies: every other run fails, and the rest bring an empty object.
    useless = inputs[1][2].withColumns({"status": F.expr("if(run_id % 2 = 0, 500, 200)"), "body": F.lit("{}")})
    with pytest.raises(ValueError, match="hourly_rows is 0"):
        _run(tables, inputs, useless)
    assert tables.analytics() is None and tables.hours.hourly().isEmpty() and not tables.daily.read().isEmpty()
    run = tables.runs().first()
    assert run.failed_requests > 0 and run.rejected_payloads > 0
    assert not _run(tables, inputs).isEmpty()
