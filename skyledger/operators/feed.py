"""Cleaning and acceptance rules for the flat observation feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import nan_to_null
from skyledger.schemas import NAME_MAX_LENGTH

# Columns the stored tables declare NOT NULL, and those with a length limit.
REQUIRED_COLUMNS = ["city", "country", "latitude", "longitude", "time"]
LENGTH_LIMITED_COLUMNS = ["city", "country"]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every double column with NaN read as NULL."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def acceptable(
    required: list[str] = REQUIRED_COLUMNS,
    limited: list[str] = LENGTH_LIMITED_COLUMNS,
    max_length: int = NAME_MAX_LENGTH,
) -> Column:
    """True for rows the hourly table's NOT NULL and length rules accept."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c in limited:
        cond = cond & (F.coalesce(F.length(c), F.lit(0)) <= max_length)
    return cond


def accepted_rows(df: DataFrame) -> DataFrame:
    """Feed rows, NaN as NULL, that pass the NOT NULL and length rules."""
    return nan_as_null(df).filter(acceptable())
