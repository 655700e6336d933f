"""Streaming loads of the observation feed and the API responses.

Every micro-batch goes through ``foreachBatch`` into tables whose writes are
keyed by the batch id, so a batch replayed after a failure rewrites its own
output instead of adding to it; the stream checkpoint records progress and a
restart resumes from it. No watermark is used: a key first seen months late
is still inserted, as the batch load would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.analytics import city_analytics
from skyledger.operators.daily import DAILY_KEYS, daily_mean, daily_summary
from skyledger.plans.hourly import HourlyStore
from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.session import list_dirs, path_exists
from skyledger.sources.tables import stream_table
from skyledger.streaming.daily import DailyByDate


class HourlyStreamSink:
    """foreachBatch handler: insert first deliveries, refresh touched days.

    With ``daily`` the days a batch touched are recomputed from all stored
    hours; with ``analytics_path`` the analytics table is rebuilt from the
    whole stored history after any batch that stored a new hour, because
    baselines and ranks depend on all of it.
    """

    def __init__(self, store: HourlyStore, daily: DailyByDate | None = None, analytics_path: str | None = None):
        self.store = store
        self.daily = daily
        self.analytics_path = analytics_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        load_id = f"epoch-{epoch_id:09d}"
        result = self.store.write_load(batch, load_id)
        if result.rows_inserted == 0:
            return
        if self.daily is not None:
            touched = self.store.hourly_of(load_id).select("date").distinct()
            hours = self.store.hourly().join(touched, "date", "left_semi")
            self.daily.write_dates(daily_summary(hours), epoch_id)
        if self.analytics_path is not None:
            rows = city_analytics(daily_mean(self.store.hourly()))
            # The table before stays readable until the new one is whole.
            rows.write.mode("overwrite").parquet(f"{self.analytics_path}/epoch={epoch_id}")

    def analytics(self) -> DataFrame | None:
        """The newest analytics table that was written to its end; None before the first."""
        spark = self.store.spark
        found = [int(name.removeprefix("epoch=")) for name in list_dirs(spark, self.analytics_path)]
        whole = [e for e in found if path_exists(spark, f"{self.analytics_path}/epoch={e}/_SUCCESS")]
        return spark.read.parquet(f"{self.analytics_path}/epoch={max(whole)}") if whole else None


def run_hourly_stream(
    spark: SparkSession,
    source_path: str,
    root: str,
    daily: bool = False,
    analytics: bool = False,
    files_per_batch: int | None = None,
) -> HourlyStreamSink:
    """Drain the feed table, a file or a folder of part files, into the stored tables under ``root`` and stop.

    ``availableNow`` processes everything present, in as many micro-batches
    as the source limits allow, then ends; calling again after a stop
    resumes from the checkpoint.
    """
    sink = HourlyStreamSink(
        HourlyStore(spark, f"{root}/hourly"),
        DailyByDate(spark, f"{root}/daily") if daily else None,
        f"{root}/spark_city_analytics" if analytics else None,
    )
    query = (
        stream_table(spark, source_path, OBSERVATION_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def daily_view(sink: HourlyStreamSink) -> DataFrame:
    return sink.daily.read().select(*DAILY_KEYS, *[c for c in sink.daily.read().columns if c not in DAILY_KEYS])
