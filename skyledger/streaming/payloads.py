"""Streaming ingest of API responses: stamp, validate, quarantine, flatten.

Each micro-batch writes its accepted rows and its rejects into folders named
by the batch id, so a replayed batch replaces its own output and every
response is processed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.tables import stream_table

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


class PayloadStreamSink:
    def __init__(self, locations: DataFrame, root: str, check, flatten):
        self.locations = locations
        self.root = root.rstrip("/")
        self.check = check
        self.flatten = flatten

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        from skyledger.sources.payloads import place_names

        landed = batch.filter((F.col("status") == 200) & F.col("body").isNotNull()).join(
            place_names(self.locations), "location_id", "left"
        )
        checked = self.check(landed)
        # Materialise the checks once; both outputs read the written result.
        staged = f"{self.root}/_staged/epoch={epoch_id}"
        checked.drop("_p").write.mode("overwrite").parquet(staged)
        spark = batch.sparkSession
        done = spark.read.parquet(staged)
        from skyledger.sources.payloads import parse_payload

        done = done.withColumn("_p", parse_payload(F.col("body")))
        done.filter(F.col("reason").isNotNull()).select("response_id", "location_id", "reason").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/quarantine/epoch={epoch_id}")
        self.flatten(done).write.mode("overwrite").parquet(f"{self.root}/flattened/epoch={epoch_id}")

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(
            f"{self.root}/{name}"
        ).drop("epoch")


def run_payload_stream(
    spark: SparkSession, source_path: str, locations: DataFrame, root: str,
    check, flatten, files_per_batch: int | None = None,
) -> PayloadStreamSink:
    sink = PayloadStreamSink(locations, root, check, flatten)
    query = (
        stream_table(spark, source_path, RESPONSE_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
