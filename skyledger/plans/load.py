"""The load job: stored hourly tables plus the daily summary, merged by key.

``daily_weather_summary`` is a Parquet table partitioned by month and
written in epochs: an upsert rewrites only the months its updates touch,
into a new epoch folder, and commits the epoch afterwards. Readers take each
month from its newest committed epoch, so a reader never sees a half-written
merge, the table being read is never overwritten in place, and a refresh of
a few days costs a month's rows rather than the whole table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.daily import daily_summary
from skyledger.operators.feed import nan_as_null
from skyledger.operators.keyed import upsert
from skyledger.plans.commits import DAILY_RECORD, commit, records
from skyledger.plans.hourly import HourlyStore
from skyledger.schemas import DAILY_MEASURES, STORED_DAILY_COLUMNS
from skyledger.session import list_dirs

SUMMARY_KEYS = ["city", "date"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in DAILY_MEASURES]
    + [T.StructField("computed_at", T.TimestampNTZType())]
)


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


class DailyTable:
    """The daily summary table: month partitions written in committed epochs.

    ``log`` is the folder of the commit log, for tables that share one.
    """

    def __init__(self, spark: SparkSession, root: str, log: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log or f"{self.root}/_epochs"

    def merges(self) -> DataFrame:
        """The commit log: keys inserted, updated and rejected by each epoch."""
        return records(self.spark, self.log, DAILY_RECORD)

    def rejected(self, epoch: int) -> DataFrame:
        """Keys that the merge of an epoch rejected, with the countries they were computed under."""
        return self.spark.read.parquet(f"{self.root}/_rejected/epoch={epoch}")

    def _commit_log(self) -> list:
        return self.merges().select("epoch", "full").collect()

    def committed_epochs(self) -> list[int]:
        """Committed epochs from the newest full one on; older ones are superseded."""
        log = self._commit_log()
        base = max((r.epoch for r in log if r.full), default=0)
        return sorted({r.epoch for r in log if r.epoch >= base})

    def version(self) -> int:
        return max((r.epoch for r in self._commit_log()), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def layout(self) -> dict[str, int]:
        """Newest committed epoch holding each month, from a folder listing."""
        newest: dict[str, int] = {}
        for e in self.committed_epochs():
            for name in list_dirs(self.spark, f"{self.root}/epoch={e}"):
                if name.startswith("month="):
                    newest[name[len("month="):]] = e
        return newest

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Current rows, optionally of some months only (partition-pruned)."""
        layout = self.layout()
        if months is not None:
            layout = {m: e for m, e in layout.items() if m in set(months)}
        if not layout:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        by_epoch: dict[int, list[str]] = {}
        for m, e in layout.items():
            by_epoch.setdefault(e, []).append(m)
        wanted = None
        for e, ms in by_epoch.items():
            cond = (F.col("epoch") == e) & F.col("month").isin(ms)
            wanted = cond if wanted is None else wanted | cond
        schema = T.StructType(
            list(DAILY_SCHEMA.fields)
            + [T.StructField("epoch", T.IntegerType()), T.StructField("month", T.StringType())]
        )
        df = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        return df.filter(wanted).select(*STORED_DAILY_COLUMNS)

    def write_months(self, rows: DataFrame, changes: Observation | None = None, full: bool = False, visible: bool = True) -> int:
        """Write whole months of rows as the next epoch, then commit it if ``visible``.

        Every month present in ``rows`` replaces that month; months absent
        keep their earlier rows, unless ``full`` marks the epoch as holding
        the whole table, after which older epochs are no longer read. When
        ``rows`` carries a ``_change`` column,
        its inserted and updated counts are observed into ``changes`` during
        the write (below the range shuffle, whose sampling pass must not
        count) and the column is not stored.
        """
        e = self.version() + 1
        ranged = (
            rows.withColumn("month", month_of(F.col("date")))
            .repartitionByRange("month", "date", "city")
            .sortWithinPartitions("date", "city")
        )
        if changes is not None:
            ranged = ranged.observe(
                changes,
                F.count_if(F.col("_change") == "inserted").alias("inserted"),
                F.count_if(F.col("_change") == "updated").alias("updated"),
            )
        ranged.select(*STORED_DAILY_COLUMNS, "month").write.mode("overwrite").partitionBy("month").parquet(
            f"{self.root}/epoch={e}"
        )
        if visible:
            commit(self.spark, self.log, {"epoch": e, "full": full})
        return e

    def ensure(self, initial: DataFrame | None = None) -> None:
        """Create the table if absent, seeded with ``initial`` rows."""
        if not self.exists():
            rows = initial if initial is not None else self.spark.createDataFrame([], DAILY_SCHEMA)
            self.write_months(rows, full=True)

    def compact(self) -> int:
        """Rewrite the current table as one full epoch.

        Readers then list only that epoch and later ones; the folders of
        older epochs are left in place for the operator to remove.
        """
        return self.write_months(self.read(), full=True)


def single_country_updates(updates: DataFrame, keys: list[str] = SUMMARY_KEYS) -> tuple[DataFrame, DataFrame]:
    """Split updates into accepted rows and keys holding several countries.

    A (city, date) computed under two countries would make the merge
    ambiguous, so all its rows are rejected into a report instead.
    """
    w = Window.partitionBy(*keys)
    counted = updates.withColumn("_countries", F.size(F.collect_set("country").over(w)))
    accepted = counted.filter(F.col("_countries") == 1).drop("_countries")
    rejected = (
        counted.filter(F.col("_countries") > 1)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("country")).alias("countries"))
        .withColumn("reason", F.lit("several_countries"))
    )
    return accepted, rejected


@dataclass
class MergeResult:
    table: DataFrame
    inserted: int
    updated: int
    rejected: DataFrame
    record: dict


def stored_daily_rows(stored: DataFrame) -> DataFrame:
    """Stored summary rows, NaN read as NULL, one row per (city, date)."""
    return nan_as_null(stored).dropDuplicates(SUMMARY_KEYS)


def merge_daily(target: DataFrame, updates: DataFrame, run_ts: Column) -> tuple[DataFrame, DataFrame]:
    """The merged summary (with ``_change``) and the rejected update keys."""
    accepted, rejected = single_country_updates(updates)
    merged = upsert(
        stored_daily_rows(target),
        accepted,
        SUMMARY_KEYS,
        replace=DAILY_MEASURES,
        keep=["country"],
        stamp="computed_at",
        stamp_value=run_ts,
    )
    return merged, rejected


def upsert_daily(table: DailyTable, updates: DataFrame, run_ts: Column | None = None, visible: bool = True) -> MergeResult:
    """Merge updates into the daily table, rewriting only the months they touch.

    The updates are worked out once and kept beside the table, with the keys that
    were rejected. Stored rows of the touched months are read (partition-pruned),
    merged with the accepted updates and written once as the next epoch, counting
    inserted and updated keys during the write. The commit holds the counts. The
    list of touched months is bounded by the calendar. Without ``visible`` the
    caller commits the merge by its ``record``.
    """
    run_ts = run_ts if run_ts is not None else F.localtimestamp()
    epoch = table.version() + 1
    staged = f"{table.root}/_updates/epoch={epoch}"
    updates.write.mode("overwrite").parquet(staged)
    accepted, rejected = single_country_updates(table.spark.read.schema(updates.schema).parquet(staged))
    rejected.write.mode("overwrite").parquet(f"{table.root}/_rejected/epoch={epoch}")
    rejected = table.rejected(epoch)
    months = [r.m for r in accepted.select(month_of(F.col("date")).alias("m")).distinct().collect()]
    merged = upsert(
        stored_daily_rows(table.read(months)), accepted, SUMMARY_KEYS,
        replace=DAILY_MEASURES, keep=["country"], stamp="computed_at", stamp_value=run_ts,
    )
    by = {}
    if months:
        changes = Observation(f"merge_{uuid.uuid4().hex[:8]}")
        table.write_months(merged, changes, visible=False)
        by = changes.get
    counts = {"days_inserted": by.get("inserted", 0), "days_updated": by.get("updated", 0), "days_rejected": rejected.count()}
    record = {"epoch": epoch, "full": False, **counts}
    if visible:
        commit(table.spark, table.log, record)
    return MergeResult(table.read(), counts["days_inserted"], counts["days_updated"], rejected, record)


def load_job(
    store: HourlyStore,
    daily: DailyTable,
    feed: DataFrame,
    stored_daily: DataFrame,
    run_ts: Column | None = None,
) -> DataFrame:
    """Create tables if absent, load new hours, upsert the summary, report counts.

    One row per table: rows inserted, rows updated and rows after the load.
    Rows breaking the NOT NULL or length rules are set aside, not written.
    """
    spark = store.spark
    daily.ensure(stored_daily_rows(stored_daily).select(*STORED_DAILY_COLUMNS))
    # Every run offers the whole batch; only keys not yet stored go in.
    load = store.write_load(feed, f"run-{uuid.uuid4().hex[:12]}", run_ts, raw=True)
    inserted_hours = load.rows_inserted
    result = upsert_daily(daily, daily_summary(store.hourly()), run_ts)
    hourly_total = store.hourly().count()
    raw_total = store.raw_table().count()
    daily_total = result.table.count()
    return spark.createDataFrame(
        [
            ("raw_weather", inserted_hours, 0, raw_total),
            ("weather_hourly", inserted_hours, 0, hourly_total),
            ("daily_weather_summary", result.inserted, result.updated, daily_total),
        ],
        "table_name string, rows_inserted bigint, rows_updated bigint, rows_total bigint",
    )
