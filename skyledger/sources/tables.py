"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.schemas import OBSERVATION_SCHEMA
from skyledger.session import is_file


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat hourly feed with its declared schema (no inference)."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(
        f"{tables_dir.rstrip('/')}/observations.parquet"
    )


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of part files, read as a stream.

    File streams watch folders only, so a single file is found in its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", re.sub(r"([\\*?\[\]{}])", r"\\\1", name))
    return reader.parquet(path)
