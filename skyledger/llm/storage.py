"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes a table as Parquet and reads it back.

    This cuts the lineage: a lost executor costs no more than the steps after
    the table, and a table used several times is computed once.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
