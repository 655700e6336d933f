"""Loading the observation feed into the stored hourly tables.

``weather_hourly`` and ``raw_weather`` hold one row per (city, time): the
first delivery in arrival order (received_at, then seq).
Stored rows are never replaced. The tables are Parquet folders partitioned
by load and date; a small commit log records which loads are complete, and
readers see committed loads only, in both tables. A load stopped half way is simply
run again: it overwrites its own folders, so no key is stored twice. Compaction writes
all stored hours as one load, whose commit names the loads that it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.enrich import enrich, raw_projection
from skyledger.operators.feed import acceptable, accepted_rows, nan_as_null
from skyledger.operators.keyed import first_new_per_hour, first_per_hour
from skyledger.operators.quality import rule_failures
from skyledger.plans.commits import HOURLY_RECORD, commit, records
from skyledger.schemas import HOURLY_COLUMNS, HOURLY_SCHEMA, OBSERVATION_SCHEMA, RAW_WEATHER_COLUMNS
from skyledger.session import list_dirs, path_exists

HOUR_KEYS = ["city", "time"]
ARRIVAL_ORDER = ["received_at", "seq"]
# Delivery lineage kept beside each stored hour: which feed row was stored.
LINEAGE_COLUMNS = ["seq", "batch_date", "received_at"]


def first_deliveries(feed: DataFrame, readings: list[str] | None = None) -> DataFrame:
    """Accepted feed rows reduced to the first delivery of each (city, time).

    ``readings`` limits the carried readings to those a query needs; the
    projection happens before the dedupe, so the Parquet scan and the
    shuffle only move those columns. ``None`` keeps every reading.
    """
    if readings is not None:
        keep = ["seq", "batch_date", "received_at", "city", "country", "latitude", "longitude", "time"]
        keep += list(readings)
        feed = feed.select(*[c for c in feed.columns if c in keep])
    return first_per_hour(accepted_rows(feed), "city", ARRIVAL_ORDER)


def stored_hours(feed: DataFrame, readings: list[str] | None = None) -> DataFrame:
    """The enriched hourly table a full load of ``feed`` produces.

    With ``readings`` only those readings (and what derives from them) are
    present; see ``first_deliveries``.
    """
    return enrich(first_deliveries(feed, readings))


@dataclass
class LoadResult:
    load_id: str
    first_batch: object
    last_batch: object
    rows_inserted: int
    rows_rejected: int

    def record(self, batches: list[tuple[dt.date, int]] = (), replaces: list[str] = ()) -> dict:
        """What the commit log says of the load."""
        found = asdict(self) | {"batches": [date for date, _ in batches], "contents": [content for _, content in batches]}
        return found | {"replaces": list(replaces)}


class HourlyStore:
    """The stored hourly and raw tables under one root folder.

    ``log`` is the folder of the commit log, for tables that share one.
    """

    def __init__(self, spark: SparkSession, root: str, log: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hourly_path = f"{self.root}/weather_hourly"
        self.rejected_path = f"{self.root}/rejected_rows"
        self.commits_path = log or f"{self.root}/_commits"

    # -- reading -----------------------------------------------------------
    def commits(self) -> DataFrame:
        return records(self.spark, self.commits_path, HOURLY_RECORD)

    def committed_ids(self) -> list[str]:
        """Loads that hold the stored hours: committed, and not replaced by a rewrite of the table."""
        replaced = self.commits().select(F.explode("replaces").alias("load_id"))
        return [r.load_id for r in self.commits().select("load_id").distinct().join(replaced, "load_id", "left_anti").collect()]

    def committed_batches(self) -> set[tuple[dt.date, int]]:
        """Batch dates that committed loads took in, each with the checksum of its deliveries."""
        taken = self.commits().select(F.explode(F.arrays_zip("batches", "contents")).alias("batch"))
        return {(r.batches, r.contents) for r in taken.select("batch.*").distinct().collect()}

    HOURLY_STORED = LINEAGE_COLUMNS + HOURLY_COLUMNS + ["loaded_at"]

    def _stored_schema(self, columns: list[str]):
        schema = stored_schema(columns)
        return T.StructType(list(schema.fields) + [T.StructField("load_id", T.StringType())])

    def _scan(self, path: str, columns: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema(columns))
            .option("basePath", path)
            .parquet(path)
        )

    def _read(self, path: str, columns: list[str], exclude: str | None = None) -> DataFrame:
        ids = [i for i in self.committed_ids() if i != exclude]
        if not ids:
            return self.spark.createDataFrame([], stored_schema(columns))
        return self._scan(path, columns).filter(F.col("load_id").isin(ids)).select(*columns)

    def hourly_of(self, load_id: str) -> DataFrame:
        """The hourly rows one load inserted."""
        return self._read_load(self.hourly_path, load_id, self.HOURLY_STORED)

    def raw_of(self, load_id: str) -> DataFrame:
        """The raw rows one load inserted."""
        return as_raw(self.hourly_of(load_id))

    def _read_load(self, path: str, load_id: str, columns: list[str]) -> DataFrame:
        return self._scan(f"{path}/load_id={load_id}", columns).drop("load_id").withColumn(
            "load_id", F.lit(load_id)
        ).select(*columns)

    def hourly(self, exclude: str | None = None) -> DataFrame:
        """Committed rows of ``weather_hourly`` (with lineage and ``loaded_at``).

        ``exclude`` leaves out one load, so a load being redone compares
        against everything stored before it, not against its own rows.
        """
        return self._read(self.hourly_path, self.HOURLY_STORED, exclude)

    def stored_near(self, batch: DataFrame, load_id: str) -> DataFrame | None:
        """Keys of the hours that other loads stored on the dates of a batch; ``None`` without any.

        Only those date folders are listed and read, so a load does not slow down
        with every past one. The dates are bounded by the calendar span of the batch.
        """
        others = [i for i in self.committed_ids() if i != load_id]
        if not others:
            return None
        dates = {f"date={r.d}" for r in batch.select(F.to_date("time").alias("d")).distinct().collect()}
        loads = [f"{self.hourly_path}/load_id={i}" for i in others]
        folders = [f"{load}/{name}" for load in loads for name in list_dirs(self.spark, load) if name in dates]
        if not folders:
            return None
        return self.spark.read.schema(stored_schema(HOUR_KEYS)).parquet(*folders)

    def raw(self) -> DataFrame:
        """The stored hours as ``raw_weather`` rows: the same first deliveries under the API names."""
        return as_raw(self.hourly())

    def raw_table(self) -> DataFrame:
        """The stored ``raw_weather`` table: hours of all committed loads that wrote it, as they were first stored."""
        columns = list(dict.fromkeys(LINEAGE_COLUMNS + RAW_WEATHER_COLUMNS + ["ingested_at"]))
        path = f"{self.root}/raw_weather"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], stored_schema(columns))
        return self._scan(path, columns).join(self.commits().select("load_id").distinct(), "load_id", "left_semi").select(*columns)

    # -- writing -----------------------------------------------------------
    def write_load(
        self,
        batch: DataFrame,
        load_id: str,
        run_ts: Column | None = None,
        visible: bool = True,
        batches: list[tuple[dt.date, int]] = (),
        raw: bool = False,
    ) -> LoadResult:
        """Insert the new hours of one batch (or run of batches) and commit it.

        Rows failing the NOT NULL or length rules go to ``rejected_rows``
        instead. Within the batch the first delivery per key wins, and keys
        already stored are skipped. Writing overwrites this load's folders,
        so redoing an interrupted load leaves no duplicates. With ``raw`` the
        same hours go to the stored ``raw_weather`` table, under the same commit.
        Without ``visible`` the caller commits the load by its ``record``.
        """
        run_ts = run_ts if run_ts is not None else F.localtimestamp()
        # Counts are observed while the writes run, not by reading back.
        seen, failed = Observation(f"batch_{load_id}"), Observation(f"rejected_{load_id}")
        inserted_obs = Observation(f"inserted_{load_id}")
        observed = batch.observe(seen, F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"))
        rejected = rule_failures(nan_as_null(observed).filter(~acceptable())).observe(failed, F.count(F.lit(1)).alias("rows"))
        new = first_new_per_hour(accepted_rows(batch), self.stored_near(batch, load_id), "city", ARRIVAL_ORDER)
        new_hourly = enrich(new, keep=LINEAGE_COLUMNS).withColumn("loaded_at", run_ts)
        clustered = clustered_by_date(new_hourly).observe(inserted_obs, F.count(F.lit(1)).alias("rows"))
        hourly_dir = f"{self.hourly_path}/load_id={load_id}"
        clustered.write.mode("overwrite").partitionBy("date").parquet(hourly_dir)
        rejected.write.mode("overwrite").parquet(f"{self.rejected_path}/load_id={load_id}")
        if raw:
            self.raw_of(load_id).write.mode("overwrite").parquet(f"{self.root}/raw_weather/load_id={load_id}")
        span = seen.get
        result = LoadResult(
            load_id, span.get("first_batch"), span.get("last_batch"),
            inserted_obs.get.get("rows", 0), failed.get.get("rows", 0),
        )
        if visible:
            commit(self.spark, self.commits_path, result.record(batches))
        return result

    def rewrite(self, rows: DataFrame, replaced: list[str]) -> str:
        """Write the whole table anew as one load in place of the loads it was read from.

        ``rows`` are all stored hours, perhaps with changed readings or columns
        beside the stored ones. The commit is one small file: before it, readers
        take the old loads, after it the new one. Returns the new load's folder.
        The old folders stay for the operator to remove.
        """
        load_id = f"rewrite-{uuid.uuid4().hex[:12]}"
        folder = f"{self.hourly_path}/load_id={load_id}"
        clustered_by_date(rows).write.partitionBy("date").parquet(folder)
        commit(self.spark, self.commits_path, LoadResult(load_id, None, None, 0, 0).record(replaces=replaced))
        return folder

    def compact(self) -> None:
        """Fold all loads into one, so that reads do not slow down with every past load."""
        ids = self.committed_ids()
        if len(ids) > 1:
            self.rewrite(self.hourly(), ids)


def as_raw(hourly: DataFrame) -> DataFrame:
    """Stored hourly rows as raw-table rows: API names, ``ingested_at`` stamp."""
    return raw_projection(
        hourly.withColumnRenamed("loaded_at", "ingested_at"),
        keep=LINEAGE_COLUMNS + ["ingested_at"],
    )


def clustered_by_date(df: DataFrame) -> DataFrame:
    """Gather the rows of each date before a date-partitioned write.

    A date folder then gets about one file instead of one per task. Partitions
    of an even size are made from what the shuffle wrote, so a busy date is still
    split across several tasks, and the rows are worked out once.
    """
    return df.hint("rebalance", F.col("date"))


def stored_schema(columns: list[str]) -> T.StructType:
    """Declared types of stored hourly or raw columns, in the order given."""
    fields = {f.name: f for f in list(HOURLY_SCHEMA.fields) + list(OBSERVATION_SCHEMA.fields)}
    fields["loaded_at"] = T.StructField("loaded_at", T.TimestampNTZType())
    fields["ingested_at"] = T.StructField("ingested_at", T.TimestampNTZType())
    return T.StructType([fields[c] for c in columns])


def load_feed(store: HourlyStore, feed: DataFrame, batches_per_load: int | None = None) -> list[LoadResult]:
    """Load the feed batch after batch in batch-date order, resuming safely.

    The log of commits names every batch date that a load took in, with a checksum
    of its deliveries. Only dates that it does not name with the same deliveries are
    loaded, so after a stop the same call carries on, and a batch or a part of one
    that is delivered late is loaded when it is there. A load whose folder exists
    but never committed is redone from scratch. Only batch dates, one per delivery
    day, reach this process.
    """
    done = store.committed_batches()
    used = {r.load_id for r in store.commits().select("load_id").distinct().collect()}
    content = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64(*HOUR_KEYS, *ARRIVAL_ORDER)))
    found = feed.groupBy("batch_date").agg(content.alias("content")).orderBy("batch_date").collect()
    pending = [(r.batch_date, r.content) for r in found if (r.batch_date, r.content) not in done]
    step = batches_per_load or max(1, len(pending))
    results = []
    for first in range(0, len(pending), step):
        batches = pending[first : first + step]
        batch = feed.filter(F.col("batch_date").isin([date for date, _ in batches]))
        name = f"{batches[0][0]:%Y%m%d}-{batches[-1][0]:%Y%m%d}"
        # Committed folders stay as they are: a date that is loaded again gets a new one.
        load_id = next(i for i in (name, *(f"{name}-{k}" for k in range(2, len(used) + 3))) if i not in used)
        used.add(load_id)
        results.append(store.write_load(batch, load_id, batches=batches))
    return results
