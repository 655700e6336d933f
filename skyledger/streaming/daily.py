"""A daily table refreshed a few dates at a time.

Each refresh writes the recomputed rows of the dates it touched into its own
folder (``epoch=<n>/date=<d>``); readers keep, for every date, the rows of
the newest refresh that wrote it. Redoing a refresh overwrites only its own
folder, so a retried micro-batch is harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import DAILY_MEASURES
from skyledger.session import list_dirs

DAILY_BY_DATE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("country", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in DAILY_MEASURES]
    + [T.StructField("epoch", T.LongType()), T.StructField("date", T.DateType())]
)


class DailyByDate:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write_dates(self, rows: DataFrame, epoch: int) -> None:
        rows.repartitionByRange("date", "city").write.mode("overwrite").partitionBy("date").parquet(
            f"{self.root}/epoch={epoch}"
        )

    def read(self) -> DataFrame:
        """Rows of every date from the newest refresh that wrote it.

        Which refresh holds a date comes from the folder listing, so the scan
        is pruned to exactly those folders.
        """
        schema = DAILY_BY_DATE_SCHEMA
        newest: dict[str, int] = {}
        for name in sorted(list_dirs(self.spark, self.root)):
            if name.startswith("epoch="):
                epoch = int(name[len("epoch="):])
                for d in list_dirs(self.spark, f"{self.root}/{name}"):
                    if d.startswith("date="):
                        day = d[len("date="):]
                        newest[day] = max(epoch, newest.get(day, -1))
        if not newest:
            return self.spark.createDataFrame([], schema).drop("epoch")
        by_epoch: dict[int, list[str]] = {}
        for day, epoch in newest.items():
            by_epoch.setdefault(epoch, []).append(day)
        wanted = None
        for epoch, days in by_epoch.items():
            cond = (F.col("epoch") == epoch) & F.col("date").isin([dt.date.fromisoformat(x) for x in days])
            wanted = cond if wanted is None else wanted | cond
        df = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        return df.filter(wanted).drop("epoch")
