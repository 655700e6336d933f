"""Planned requests that got no usable reply in time, found while replies stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.tables import stream_table
from skyledger.streaming.epochs import Epochs, drain
from skyledger.streaming.payloads import RESPONSE_SCHEMA

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("anchor_date", T.DateType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)


class ReplyMonitor:
    """Watches runs and replies, each a stream of its own, and reports a run's open requests when its time is up.

    Every run asks for every location, so a run is judged as a whole, once: by the
    first batch of replies that goes beyond its deadline. Folders of the report are
    numbered by the moment up to which runs were judged, so a report that was stopped
    half way is written again by the next, and none is repeated.
    """

    def __init__(self, spark: SparkSession, locations: DataFrame, root: str, minutes: int = 15):
        self.locations, self.root = locations, root
        self.limit = F.expr(f"INTERVAL {minutes} MINUTES")
        self.runs = Epochs(spark, f"{root}/runs", "run_id long, deadline timestamp")
        self.replies = Epochs(spark, f"{root}/replies", "run_id long, location_id long, requested_at timestamp, usable boolean")
        self.report = Epochs(spark, f"{root}/report", "run_id long, location_id long, city string, deadline timestamp, attempts int")

    def add_runs(self, batch: DataFrame, epoch: int) -> None:
        self.runs.write(batch.select("run_id", (F.col("started_at") + self.limit).alias("deadline")), epoch)

    def add_replies(self, batch: DataFrame, epoch: int) -> None:
        """Keep what matters of the replies, and judge the runs whose time they show to be up."""
        usable = F.coalesce((F.col("status") == 200) & F.try_parse_json("body").isNotNull(), F.lit(False))
        self.replies.write(batch.select("run_id", "location_id", "requested_at", usable.alias("usable")), epoch)
        newest = self.replies.read(epoch).agg(F.max(F.unix_micros("requested_at"))).first()[0]
        if newest is not None:
            self.judge(newest - 1)

    def judge(self, until: int | None = None) -> None:
        """Report the runs with a deadline up to ``until`` (microseconds since 1970), or all, that were not judged before."""
        deadline = F.unix_micros("deadline")
        if until is None:
            until = self.runs.read().agg(F.max(deadline)).first()[0]
        before = self.report.newest()
        if until is None or before is not None and until <= before:
            return
        due = self.runs.read().where((deadline <= until) & (deadline > (before if before is not None else -(2**63))))
        in_time = self.replies.read().join(due, "run_id").where("requested_at <= deadline").groupBy("run_id", "location_id")
        in_time = in_time.agg(F.count("*").cast("int").alias("attempts"), F.bool_or("usable").alias("usable"))
        requests = self.locations.select("location_id", F.col("name").alias("city")).join(due, how="cross")
        found = requests.join(in_time, ["run_id", "location_id"], "left").where("NOT coalesce(usable, false)")
        self.report.write(found.select("run_id", "location_id", "city", "deadline", F.coalesce("attempts", F.lit(0)).alias("attempts")), until)


def watch_replies(spark: SparkSession, runs_path: str, replies_path: str, locations: DataFrame, root: str, files_per_batch: int | None = None) -> ReplyMonitor:
    """Drain both tables and stop; calling again carries on with what has come since."""
    monitor = ReplyMonitor(spark, locations, root)
    drain(stream_table(spark, runs_path, RUN_SCHEMA, files_per_batch), monitor.add_runs, f"{root}/_checkpoint_runs")
    drain(stream_table(spark, replies_path, RESPONSE_SCHEMA, files_per_batch), monitor.add_replies, f"{root}/_checkpoint_replies")
    return monitor
