"""The commit log: small JSON records that make written folders part of a table.

Tables that share a log can be changed together: one record, written as one file,
names what each of them gained, so readers see all of it or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import path_exists

#: What each kind of table records of a change.
HOURLY_RECORD = {
    "load_id": "string", "first_batch": "date", "last_batch": "date", "rows_inserted": "bigint", "rows_rejected": "bigint",
    "batches": "array<date>", "contents": "array<bigint>", "replaces": "array<string>",
}
DAILY_RECORD = {"epoch": "int", "full": "boolean", "days_inserted": "bigint", "days_updated": "bigint", "days_rejected": "bigint"}
RUN_RECORD = {"run": "int", "failed_requests": "bigint", "rejected_payloads": "bigint", "analytics": "string"}
_ALL = HOURLY_RECORD | DAILY_RECORD | RUN_RECORD


def commit(spark: SparkSession, log: str, record: dict) -> None:
    """Append one record; its values become visible together."""
    schema = ", ".join(f"{name} {_ALL[name]}" for name in record)
    row = spark.createDataFrame([tuple(record.values())], schema).withColumn("committed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").json(log)


def records(spark: SparkSession, log: str, kind: dict[str, str]) -> DataFrame:
    """Records that concern one kind of table, the first field of which they have."""
    schema = ", ".join(f"{name} {type_}" for name, type_ in kind.items()) + ", committed_at timestamp"
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(log).where(F.col(next(iter(kind))).isNotNull())
