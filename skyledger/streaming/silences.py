"""Alerts for cities from which nothing arrives any more, raised while the feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.feed import accepted_rows
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.sources.tables import stream_table
from skyledger.streaming.epochs import Epochs, drain

ALERTS = "city string, silent_since timestamp, alert_at timestamp, resumed_at timestamp"


class SilenceSink:
    """foreachBatch handler that keeps the last arrival of each city and writes alerts.

    A city is silent when more than ``hours`` pass without an arrival, by the clock of
    the feed itself: the newest arrival of any city. An open silence is raised by the
    first batch that shows it. When the city is heard again, the alert is written once
    more with ``resumed_at``. State is one row per city, written anew by each batch, so
    a batch that runs again after a stop finds the state before it.
    """

    def __init__(self, spark: SparkSession, root: str, hours: int = 168):
        self.limit = F.expr(f"INTERVAL {hours} HOURS")
        self.heard = Epochs(spark, f"{root}/heard", "city string, last timestamp, raised boolean")
        self.alerts = Epochs(spark, f"{root}/alerts", ALERTS)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        before = self.heard.newest(before=epoch)
        known = self.heard.read(before if before is not None else -1)
        arrivals = accepted_rows(batch).select("city", F.col("received_at").alias("at")).distinct()
        # Arrivals not after the last one known have been counted.
        new = arrivals.join(known.select("city", "last"), "city", "left").where("last IS NULL OR at > last").select("city", "at")
        every = new.union(known.select("city", F.col("last").alias("at")))
        gaps = every.withColumn("since", F.expr("lag(at) OVER (PARTITION BY city ORDER BY at)"))
        ended = gaps.where(F.col("at") > F.col("since") + self.limit).select("city", F.col("since").alias("silent_since"), F.col("at").alias("resumed_at"))

        last = every.groupBy("city").agg(F.max("at").alias("last"))
        newest = last.agg(F.max("last")).first()[0]
        state = last.join(known.select("city", F.col("last").alias("_before"), "raised"), "city", "left")
        silent = F.col("last") + self.limit < F.lit(newest).cast("timestamp")
        raised = F.coalesce(F.col("raised") & (F.col("last") == F.col("_before")), F.lit(False))
        opened = state.where(silent & ~raised).select("city", F.col("last").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
        alerts = ended.union(opened).withColumn("alert_at", F.col("silent_since") + self.limit)
        self.alerts.write(alerts.select("city", "silent_since", "alert_at", "resumed_at"), epoch)
        self.heard.write(state.select("city", "last", (silent | raised).alias("raised")), epoch)

    def silences(self) -> DataFrame:
        """One row per silence, with ``resumed_at`` once the city was heard again."""
        return self.alerts.read().groupBy("city", "silent_since", "alert_at").agg(F.max("resumed_at").alias("resumed_at"))


def watch_silences(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None) -> SilenceSink:
    """Drain the feed table and stop; calling again carries on with what has come since."""
    sink = SilenceSink(spark, root)
    drain(stream_table(spark, source_path, OBSERVATION_SCHEMA, files_per_batch), sink, f"{root}/_checkpoint")
    return sink
