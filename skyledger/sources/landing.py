"""Landed payloads: JSON Lines records, one folder per fetch date.

Each record stands for one landed file (``<city lower>_<fetch date>.json``)
and carries the stamped payload as compact JSON text. JSON Lines keeps the
files splittable. A rerun replaces the records of the files that it lands again
and leaves all others: every landing is added, and readers take the latest record
of each file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)


def land(files: DataFrame, path: str) -> None:
    """Add landed records. A busy fetch date is written by several tasks, each with a range of its files."""
    (
        files.withColumn("landed_at", F.current_timestamp())
        .select(*LANDED_SCHEMA.fieldNames())
        .repartitionByRange("fetch_date", "file_name")
        .write.mode("append")
        .partitionBy("fetch_date")
        .json(path)
    )


def read_landed(spark: SparkSession, path: str, fetch_date: dt.date | None = None) -> DataFrame:
    """The latest record of each landed file; one fetch date reads one folder.

    The latest landing is found from the small columns alone, so payload texts are
    not grouped.
    """
    reader = spark.read.schema(LANDED_SCHEMA).option("basePath", path)
    landed = reader.json(path if fetch_date is None else f"{path.rstrip('/')}/fetch_date={fetch_date.isoformat()}")
    key = ["file_name", "fetch_date", "landed_at"]
    latest = landed.groupBy(*key[:2]).agg(F.max("landed_at").alias("landed_at"))
    return landed.join(latest, key, "left_semi").select(*LANDED_SCHEMA.fieldNames())


def read_documents(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A folder of ``*.json`` files holding one (possibly pretty-printed) document each.

    Reads with a declared schema; a file that is not valid JSON keeps its
    text in ``_corrupt_record``. ``file_name`` comes from the file metadata.
    An empty folder gives no rows.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    df = (
        spark.read.schema(full)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("pathGlobFilter", "*.json")
        .json(folder)
    )
    return df.withColumn("file_name", F.col("_metadata.file_name"))
