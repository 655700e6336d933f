"""Enriched hourly rows as headed CSV batches, one folder per batch date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import HOURLY_SCHEMA

# Keep names with leading or trailing spaces intact, and keep empty text
# distinct from NULL, which is written as \N. Quotes in text are doubled.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

# Readings repeat so much that compressed files are a fraction of the size. Readers take
# a compressed file as a whole, so a large batch comes in several files.
FILE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": "1000000"}

BATCH_COLUMN = "batch_date"

# A record is one line, so line breaks in text are written as codes that start with a backslash.
LINE_CODES = {"\\": "\\-", "\n": "\\n", "\r": "\\r"}


def one_line(text: Column) -> Column:
    for character, code in LINE_CODES.items():
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def as_written(text: Column) -> Column:
    for character, code in reversed(LINE_CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def read_csv(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """Rows of a batch, or of all batches below ``base``, as they were before writing."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return _texts((reader.option("basePath", base) if base else reader).csv(path), as_written)


def batch_file_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    """Columns stored in each CSV file (the batch date lives in the folder name)."""
    return T.StructType((extra or []) + list(HOURLY_SCHEMA.fields))


def write_batches(df: DataFrame, path: str) -> None:
    """Write rows as compressed CSV with a header, one folder per batch date.

    Only the batch dates present are replaced (dynamic partition overwrite),
    so rewriting one day's batch leaves the others alone.
    """
    (
        _texts(df, one_line).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS, **FILE_OPTIONS)
        .partitionBy(BATCH_COLUMN)
        .csv(path)
    )


def batch_dates(spark: SparkSession, path: str) -> list[str]:
    """Batch dates present under ``path``, from a folder listing (no data read)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{BATCH_COLUMN}="
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def read_latest_batch(spark: SparkSession, path: str, file_schema: T.StructType) -> DataFrame:
    """The newest batch read back with declared types; fails when none exists."""
    dates = batch_dates(spark, path)
    if not dates:
        raise FileNotFoundError(f"no CSV batch under {path}")
    newest = dates[-1]
    df = read_csv(spark, f"{path.rstrip('/')}/{BATCH_COLUMN}={newest}", file_schema)
    return df.withColumn(BATCH_COLUMN, F.lit(newest).cast("date"))
