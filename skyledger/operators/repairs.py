"""Finding and mending what a first-write-wins load leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import by_day
from skyledger.schemas import API_MEASURES, DAILY_MEASURES


def fill_missing_readings(hours: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stored hours whose missing readings come from other deliveries of the same hour.

    ``hours`` has the feed's column names. Each NULL reading takes the earliest
    delivered value for the same city, country and time; a reading that has a
    value never changes. Adds ``filled``, the number of readings filled.
    """
    keys = ["city", "country", "time"]
    earliest = [F.min(F.when(F.col(m).isNotNull(), F.struct("received_at", "seq", m)))[m].alias(f"_{m}") for m in API_MEASURES]
    found = by_day(deliveries, "city").groupBy(*keys, "_day").agg(*earliest)
    joined = hours.join(found, keys, "left")
    filled = sum((F.col(m).isNull() & F.col(f"_{m}").isNotNull()).cast("int") for m in API_MEASURES)
    mended = joined.withColumn("filled", filled).withColumns({m: F.coalesce(m, f"_{m}") for m in API_MEASURES})
    return mended.select(*hours.columns, "filled")


def summary_drift(stored: DataFrame, updates: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Daily values that an update would change: one row per city, date and measure.

    Values differ when exactly one is NULL or when they lie more than
    ``tolerance`` apart. Keys on one side only give no rows.
    """
    joined = stored.alias("s").join(updates.alias("u"), ["city", "date"])
    pairs = F.array(
        *(
            F.struct(F.lit(m).alias("measure"), F.col(f"s.{m}").alias("stored_value"), F.col(f"u.{m}").alias("new_value"))
            for m in DAILY_MEASURES
        )
    )
    differs = "(stored_value IS NULL) <> (new_value IS NULL) OR abs(stored_value - new_value) > " + repr(tolerance)
    return joined.select("city", "date", F.inline(pairs)).where(differs)


def missing_date_runs(places: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Unbroken runs of dates without stored hours, per place, within the stored history.

    ``places`` has ``name``; ``stored_days`` has distinct (city, date) rows. Each
    gap lies between two neighbouring stored dates of a city, so no calendar is
    made. The day after the history closes the last gap.
    """
    first, last = stored_days.agg(F.min("date"), F.max("date")).first()
    closing = places.select(F.col("name").alias("city"), F.date_add(F.lit(last).cast("date"), 1).alias("date")).distinct()
    before = F.expr("lag(date) OVER (PARTITION BY city ORDER BY date)")
    start = F.date_add(F.coalesce(before, F.date_sub(F.lit(first).cast("date"), 1)), 1)
    gaps = stored_days.union(closing).select("city", start.alias("start_date"), F.date_sub("date", 1).alias("end_date"))
    gaps = gaps.where("start_date <= end_date").withColumn("days", F.datediff("end_date", "start_date") + 1)
    return places.withColumnRenamed("name", "city").join(gaps, "city")
