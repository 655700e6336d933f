"""Next-day forecasts of a daily value, fitted to each series' own history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["city", "country"]
#: The change to the next day is a weighted sum of these terms.
TERMS = {
    "one": "1.0D",
    "to_week": "week - avg_temperature",
    "season_sin": "sin(dayofyear(date) * pi() / 182.625)",
    "season_cos": "cos(dayofyear(date) * pi() / 182.625)",
    "level": "avg_temperature / 10",
}


def with_terms(daily: DataFrame) -> DataFrame:
    """Daily rows with ``terms`` and ``next``, the value of the following date if the series has one.

    ``week`` is the mean of the last seven dates, so terms use no later value.
    """
    series = Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))
    following = F.lead(F.struct("date", "avg_temperature")).over(series)
    rows = daily.withColumns({"week": F.avg("avg_temperature").over(series.rangeBetween(-6, 0)), "_next": following})
    rows = rows.withColumn("next", F.when(F.col("_next.date") == F.date_add("date", 1), F.col("_next.avg_temperature")))
    return rows.withColumn("terms", F.array(*map(F.expr, TERMS.values()))).drop("_next", "week")


def _sums() -> list[Column]:
    """Sums from which a least-squares fit follows: products of terms, then terms times the change."""
    terms, change = [F.col("terms")[k] for k in range(len(TERMS))], F.col("next") - F.col("avg_temperature")
    return [F.sum(a * b) for a in terms for b in [*terms, change]]


def _weights(sums: np.ndarray) -> np.ndarray:
    """Weights by row of sums; a little weight on zero keeps series without variety solvable."""
    n = len(TERMS)
    table = sums.reshape(-1, n, n + 1)
    return np.linalg.solve(table[:, :, :n] + 0.1 * np.eye(n), table[:, :, n:])[:, :, 0]


def next_day_forecast(daily: DataFrame, learned_to: dt.date, prior: float = 15.0) -> DataFrame:
    """One forecast for the day after each daily row dated ``learned_to`` or later.

    ``daily`` has unique (city, country, date) rows with a non-NULL
    ``avg_temperature``; it is read more than once. Each series has weights of its
    own, fitted on values up to ``learned_to``. All series together count as
    ``prior`` more days of each one's history, so a short series leans on the others,
    and one without history forecasts by them alone.
    """
    rows = with_terms(daily)
    known = rows.where(F.col("next").isNotNull() & (F.date_add("date", 1) <= F.lit(learned_to)))
    sums = known.groupBy(*SERIES).agg(F.array(*_sums()).alias("sums"), F.count("*").alias("days"))
    size = len(TERMS) * (len(TERMS) + 1)
    # One row of sums for all series, however many there are.
    total = sums.agg(F.sum("days"), *[F.sum(F.col("sums")[k]) for k in range(size)]).first()
    shared = prior * np.array(total[1:], float) / total[0] if total[0] else np.zeros(size)

    @F.pandas_udf("array<double>")
    def fitted(found: pd.Series) -> pd.Series:
        return pd.Series(list(_weights(np.stack(found) + shared)))

    weights = F.coalesce("weights", F.lit(_weights(shared)[0].tolist()).cast("array<double>"))
    change = F.aggregate(F.zip_with("terms", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    due = rows.where(F.col("date") >= F.lit(learned_to)).join(sums.select(*SERIES, fitted("sums").alias("weights")), SERIES, "left")
    return due.select(
        *SERIES, F.date_add("date", 1).alias("date"), F.col("avg_temperature").alias("previous"),
        (F.col("avg_temperature") + change).alias("forecast"), F.col("next").alias("actual"),
    )
