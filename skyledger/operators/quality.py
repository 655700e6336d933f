"""Data-quality checks: constraint reports, the run gate, null profiles, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import null_or_nan
from skyledger.operators.feed import LENGTH_LIMITED_COLUMNS, REQUIRED_COLUMNS
from skyledger.schemas import API_MEASURES, NAME_MAX_LENGTH, OBSERVATION_SCHEMA
from pyspark.sql import types as T


def rule_failures(
    df: DataFrame,
    required: list[str] = REQUIRED_COLUMNS,
    limited: list[str] = LENGTH_LIMITED_COLUMNS,
    max_length: int = NAME_MAX_LENGTH,
) -> DataFrame:
    """Adds ``failed_rules``: the names of the row-level rules the row breaks."""
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required
    ] + [
        F.when(F.length(c) > max_length, F.lit(f"max_length:{c}")) for c in limited
    ]
    return df.withColumn("failed_rules", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def constraint_violations(
    df: DataFrame,
    keys: list[str] = ("city", "time"),
    version: str = "seq",
    required: list[str] = REQUIRED_COLUMNS,
    limited: list[str] = LENGTH_LIMITED_COLUMNS,
    max_length: int = NAME_MAX_LENGTH,
) -> DataFrame:
    """One row per rule and column with its violation count, zeros included.

    Row rules count breaking rows; the unique rule counts keys held by two
    or more distinct ``version`` values, so exact copies count once. Row
    rules run as one aggregation; the key rule needs one grouped pass.
    """
    keys = list(keys)
    row_aggs = [
        F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in required
    ] + [
        F.count_if(F.length(c) > max_length).alias(f"max_length|{c}") for c in limited
    ]
    counts = df.agg(*row_aggs)
    stack = ", ".join(
        f"'{n.split('|')[0]}', '{n.split('|')[1]}', `{n}`" for n in counts.columns
    )
    row_report = counts.selectExpr(
        f"stack({len(counts.columns)}, {stack}) as (rule, column_name, violations)"
    )
    dupes = (
        df.groupBy(*keys)
        .agg(F.count_distinct(version).alias("versions"))
        .agg(F.count_if(F.col("versions") > 1).alias("violations"))
        .select(
            F.lit("unique").alias("rule"),
            F.lit(",".join(keys)).alias("column_name"),
            "violations",
        )
    )
    return row_report.unionByName(dupes).withColumn(
        "violations", F.col("violations").cast("bigint")
    )


def quality_gate(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Counts of hourly rows, daily rows and distinct cities; raises on a zero.

    Checks run in that order and the first empty one fails the run. The
    counts are computed on executors; only the three numbers reach the
    Spark driver to decide.
    """
    h = hourly.agg(
        F.count(F.lit(1)).alias("hourly_rows"), F.count_distinct("city").alias("cities")
    )
    d = daily.agg(F.count(F.lit(1)).alias("daily_rows"))
    hr, dr = h.first(), d.first()
    row = {"hourly_rows": hr.hourly_rows, "daily_rows": dr.daily_rows, "cities": hr.cities}
    for name in ("hourly_rows", "daily_rows", "cities"):
        if row[name] == 0:
            raise ValueError(f"quality gate failed: {name} is 0")
    spark = hourly.sparkSession
    return spark.createDataFrame(
        [(row["hourly_rows"], row["daily_rows"], row["cities"])],
        "hourly_rows bigint, daily_rows bigint, cities bigint",
    )


def null_profile(feed: DataFrame, by: str = "batch_date") -> DataFrame:
    """Rows and missing cells (NULL or NaN) per delivery batch; nothing dropped."""
    numeric = {
        f.name: isinstance(f.dataType, (T.DoubleType, T.FloatType))
        for f in feed.schema.fields
    }
    cells = [
        F.when(null_or_nan(c, numeric[c]), 1).otherwise(0) for c in OBSERVATION_SCHEMA.fieldNames()
    ]
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    names = ["temperature", "humidity", "precipitation", "wind", "pressure", "cloud"]
    return feed.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(total).cast("bigint").alias("null_cells"),
        *[
            F.count_if(null_or_nan(m)).alias(f"{n}_nulls")
            for n, m in zip(names, API_MEASURES)
        ],
    )


def hourly_coverage(hourly: DataFrame) -> DataFrame:
    """Stored hours per (city, date), with readings, span and completeness."""
    return hourly.groupBy("city", "date").agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.count("temperature_celsius").cast("int").alias("temperature_hours"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    ).withColumn("complete", F.col("hours") == 24)


def delivery_lag(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct hours, the newest hour and how far behind it is.

    ``lag_days`` is the batch date minus the date of the newest hour the batch
    carried; a growing lag means the feed is falling behind. ``late_rows``
    counts rows more than seven days older than their batch. One partially
    aggregated pass per batch date; the distinct-hour count is the only
    grouped distinct.
    """
    day = F.to_date("time")
    return feed.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city", "time").alias("hours"),
        F.max("time").alias("newest_hour"),
        F.datediff(F.col("batch_date"), F.max(day)).alias("lag_days"),
        F.count_if(F.datediff(F.col("batch_date"), day) > 7).alias("late_rows"),
    )
