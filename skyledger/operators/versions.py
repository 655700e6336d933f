"""The readings of each stored hour as they changed with later deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.enrich import rename_measures
from skyledger.operators.keyed import by_day, first_per_key
from skyledger.schemas import API_MEASURES, MEASURE_RENAMES


def reading_versions(feed: DataFrame) -> DataFrame:
    """Versions of each (city, time) with their period of validity, from accepted feed rows.

    The first delivery sets the country; only its deliveries count. Each replaces the
    readings for which it has a value, and opens a version if that changes any. Of
    deliveries received together the one with the lowest seq counts.
    """
    days = by_day(feed.select("city", "country", "time", "received_at", "seq", *API_MEASURES), "city")
    distinct = first_per_key(days, ["city", "_day", "time", "country", "received_at"], ["seq"])
    hour = Window.partitionBy("city", "_day", "time").orderBy("received_at", "seq")
    own = distinct.withColumn("_country", F.first("country").over(hour)).where("country = _country")
    known = own.withColumns({m: F.last(m, ignorenulls=True).over(hour) for m in API_MEASURES})
    readings = F.struct(*API_MEASURES)
    before = F.lag(readings).over(hour)
    changed = known.withColumn("_changed", before.isNull() | ~readings.eqNullSafe(before)).where("_changed")
    periods = changed.withColumns({"valid_from": F.col("received_at"), "valid_to": F.lead("received_at").over(hour)})
    return rename_measures(periods).select("city", "country", "time", "valid_from", "valid_to", *MEASURE_RENAMES.values())


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The hours and readings that were known at a moment."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
