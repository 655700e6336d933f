"""Draining a stream into tables that are written one folder per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import list_dirs, path_exists


def drain(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything present to the sink, batch by batch, and stop; a later call carries on from the checkpoint."""
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class Epochs:
    """A table of numbered folders; writing a number again replaces its rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/epoch={number}")

    def newest(self, before: int | None = None) -> int | None:
        """The greatest number, below ``before`` if given, that was written to its end."""
        found = [int(name.removeprefix("epoch=")) for name in list_dirs(self.spark, self.path) if name.startswith("epoch=")]
        whole = [n for n in found if (before is None or n < before) and path_exists(self.spark, f"{self.path}/epoch={n}/_SUCCESS")]
        return max(whole, default=None)

    def read(self, number: int | None = None) -> DataFrame:
        """All rows, or those of one number; none if nothing was written."""
        path = self.path if number is None else f"{self.path}/epoch={number}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).drop("epoch")
