"""The scheduled run: from API replies to the analytics table, as one job.

A run lands the replies, quarantines payloads that cannot be read, stores new hours,
merges the daily summary, checks the tables and replaces the analytics table. All
tables share one commit log. The hourly, raw and daily tables change by a single
record, and the analytics table by another after the checks. So a run that stops
anywhere leaves tables that belong together, and the next run does what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.analytics import city_analytics
from skyledger.operators.daily import daily_mean, daily_summary
from skyledger.operators.enrich import raw_projection
from skyledger.operators.keyed import first_per_key
from skyledger.operators.quality import quality_gate
from skyledger.plans.commits import RUN_RECORD, commit, records
from skyledger.plans.hourly import HourlyStore, LoadResult
from skyledger.plans.load import DailyTable, stored_daily_rows, upsert_daily
from skyledger.plans.payloads import extract_to, transform_landed
from skyledger.schemas import ANALYTICS_COLUMNS, STORED_DAILY_COLUMNS
from skyledger.session import new_workspace
from skyledger.sources import landing
from skyledger.sources.tables import read_table
from skyledger.sources.transport import RecordedTransport, Transport


class EtlTables:
    """The tables that scheduled runs keep below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/_runs"
        self.hours = HourlyStore(spark, f"{self.root}/hourly", self.log)
        self.daily = DailyTable(spark, f"{self.root}/daily", self.log)

    def runs(self) -> DataFrame:
        """The run log: failed requests and rejected payloads of each run, and the analytics it wrote."""
        return records(self.spark, self.log, RUN_RECORD)

    def next_run(self) -> int:
        return (self.runs().agg(F.max("run")).first()[0] or 0) + 1

    def analytics(self) -> DataFrame | None:
        """The current analytics table; None before the first run that passed its checks."""
        newest = self.runs().where("analytics IS NOT NULL").orderBy(F.desc("run")).first()
        return self.spark.read.parquet(newest.analytics) if newest else None


def quarantine(tables: EtlTables, run: int) -> tuple[DataFrame, int]:
    """Hourly rows of all landed payloads; those that cannot be read are stored with their reason and counted."""
    rows, rejected = transform_landed(landing.read_landed(tables.spark, f"{tables.root}/landed"))
    path = f"{tables.root}/quarantine/run={run}"
    rejected.write.mode("overwrite").parquet(path)
    return rows, tables.spark.read.parquet(path).count()


def store_hours(tables: EtlTables, rows: DataFrame, run: int) -> LoadResult:
    """Write the first delivery of each new hour to the hourly and raw tables, not yet visible."""
    first = first_per_key(rows, ["city", "time"], ["requested_at", "response_id", "position"])
    names = {"fetch_date": "batch_date", "requested_at": "received_at", "response_id": "seq"}
    return tables.hours.write_load(raw_projection(first, keep=list(names)).withColumnsRenamed(names), f"run-{run}", visible=False, raw=True)


def summarise(tables: EtlTables, load: LoadResult) -> dict:
    """Merge the summary of all stored hours, new ones included, into the daily table, not yet visible."""
    hours = tables.hours.hourly(exclude=load.load_id).unionByName(tables.hours.hourly_of(load.load_id))
    return upsert_daily(tables.daily, daily_summary(hours), visible=False).record


def analyse(tables: EtlTables, run: int) -> str:
    """Write the analytics of all stored hours into a folder of their own."""
    path = f"{tables.root}/spark_city_analytics/run={run}"
    city_analytics(daily_mean(tables.hours.hourly())).select(*ANALYTICS_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def run_etl(tables: EtlTables, runs: DataFrame, locations: DataFrame, transport: Transport, stored_daily: DataFrame) -> DataFrame:
    """One scheduled run; returns the analytics table.

    ``stored_daily`` fills the daily table when there is none yet. Failed requests
    and rejected payloads are recorded and stop nothing. When a check finds an empty
    table the run ends with its error: the loaded tables stay for inspection, and
    the analytics table stays as it was.
    """
    run = tables.next_run()
    failed = extract_to(runs, locations, transport, f"{tables.root}/landed")
    rows, rejected = quarantine(tables, run)
    tables.daily.ensure(stored_daily_rows(stored_daily).select(*STORED_DAILY_COLUMNS))
    load = store_hours(tables, rows, run)
    merged = summarise(tables, load)
    log = {"run": run, "failed_requests": failed, "rejected_payloads": rejected}
    commit(tables.spark, tables.log, log | load.record() | merged)
    quality_gate(tables.hours.hourly(), tables.daily.read())
    commit(tables.spark, tables.log, {"run": run, "analytics": analyse(tables, run)})
    return tables.analytics()


def scheduled_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first scheduled run over all recorded replies."""
    runs, locations, replies, stored = (read_table(spark, tables_dir, t) for t in ("fetch_runs", "locations", "responses", "stored_daily"))
    return run_etl(EtlTables(spark, new_workspace(spark, "scheduled_etl_run")), runs, locations, RecordedTransport(replies), stored)
