"""Readings by location record, and places compared with those nearby."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import NAME_MAX_LENGTH

EARTH_RADIUS_KM = 6371.0


def folded(name: str) -> Column:
    """A name without surrounding white space and letter case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def assign_locations(feed: DataFrame, locations: DataFrame, degrees: float = 0.05) -> DataFrame:
    """Feed rows with the ``location_id`` that they belong to, or the ``reason`` why they have none.

    A row belongs to the only location whose name equals the row's city, letter case
    and surrounding white space aside, and whose coordinates lie within ``degrees``
    of the row's. Each distinct spot of the feed is looked up once.
    """
    spot = ["city", "latitude", "longitude"]
    records = locations.select(
        folded("name").alias("_name"), "location_id", F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"),
        ((F.length("name") > NAME_MAX_LENGTH) | (F.length("country") > NAME_MAX_LENGTH)).alias("_long"),
    )
    # A hair above the limit, as differences of decimals are not exact.
    near = (F.abs(F.col("latitude") - F.col("_latitude")) <= degrees + 1e-9) & (F.abs(F.col("longitude") - F.col("_longitude")) <= degrees + 1e-9)
    fits = feed.select(*spot).distinct().withColumn("_name", folded("city")).join(records, "_name").where(near)
    fits = fits.groupBy(*spot).agg(F.count("*").alias("_fits"), F.min("location_id").alias("location_id"), F.max("_long").alias("_long"))
    reason = F.when(F.col("_fits").isNull(), "no_location").when(F.col("_fits") > 1, "several_locations").when(F.col("_long"), "name_too_long")
    found = feed.join(fits, spot, "left").withColumn("reason", reason)
    return found.withColumn("location_id", F.when(F.col("reason").isNull(), F.col("location_id"))).select(*feed.columns, "location_id", "reason")


def nearest_places(places: DataFrame, most: int = 5, km: float = 300.0) -> DataFrame:
    """(location_id, neighbour_id) for up to ``most`` nearest other places within ``km``.

    Places are points in space, in cubes of ``km`` a side: all that is near lies in
    the same or an adjoining cube, at the poles and the date line as elsewhere. The
    lower id wins ties.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    points = places.select("location_id", lat.alias("lat"), lon.alias("lon"), *[F.floor(a * EARTH_RADIUS_KM / km).alias(c) for a, c in zip(axes, "xyz")])
    around = points.select(F.col("location_id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *"xyz")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    pairs = points.join(around, list("xyz")).where("location_id <> neighbour_id")
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2)
    pairs = pairs.withColumn("km", 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))).where(F.col("km") <= km)
    order = Window.partitionBy("location_id").orderBy("km", "neighbour_id")
    return pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).select("location_id", "neighbour_id")


def nearby_residuals(daily: DataFrame, pairs: DataFrame, k: float = 2.0) -> DataFrame:
    """How far each place's daily value departs from its usual difference to its neighbours.

    ``daily`` has unique (location_id, date) rows with a ``value``. A day is suspect
    when its residual exceeds ``k`` sample deviations of the place's residuals.
    """
    other = daily.select(F.col("location_id").alias("neighbour_id"), "date", F.col("value").alias("_other"))
    both = daily.join(pairs, "location_id").join(other, ["neighbour_id", "date"])
    both = both.withColumn("_difference", F.col("value") - F.col("_other"))
    usual = F.avg("_difference").over(Window.partitionBy("location_id", "neighbour_id"))
    days = both.withColumn("_off", F.col("_difference") - usual).groupBy("location_id", "date")
    days = days.agg(F.count("*").cast("int").alias("neighbours"), F.median("_off").alias("residual"))
    days = days.withColumn("deviation", F.stddev_samp("residual").over(Window.partitionBy("location_id")))
    return days.withColumn("is_suspect", F.abs("residual") > k * F.col("deviation"))


def steady_parts(values: np.ndarray, least: int = 30, score: float = 10.0) -> list[tuple[int, int]]:
    """Borders of the parts between lasting shifts of a series.

    A cut scores a b / n times the squared difference of means over the part's sample
    variance, for sides of a and b rows. The best cut above ``score`` splits a part,
    and its sides are examined in turn. Prefix sums give all cuts of a part at once.
    """
    parts, open_ = [], [(0, len(values))]
    while open_:
        first, last = open_.pop()
        own = values[first:last] - values[first:last].mean()
        n, spread = len(own), own.var(ddof=1) if len(own) > 1 else 0.0
        if n >= 2 * least and spread > 1e-18:
            a = np.arange(least, n - least + 1)
            before = np.cumsum(own)[a - 1]
            scores = a * (n - a) / n * (before / a - (own.sum() - before) / (n - a)) ** 2 / spread
            # Cuts that differ by rounding only are ties, and the earliest counts.
            best = int(np.argmax(scores >= scores.max() * (1 - 1e-12)))
            if scores[best] > score:
                open_ += [(first + int(a[best]), last), (first, first + int(a[best]))]
                continue
        parts.append((first, last))
    return parts


def lasting_shifts(residuals: DataFrame) -> DataFrame:
    """Parts of each place's residuals between lasting shifts. A place has one row a day at most."""
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        values = rows["residual"].to_numpy()
        parts = steady_parts(values)
        means = [values[a:b].mean() for a, b in parts]
        return pd.DataFrame({
            "location_id": rows["location_id"][0], "start_date": [rows["date"][a] for a, _ in parts], "end_date": [rows["date"][b - 1] for _, b in parts],
            "days": [b - a for a, b in parts], "mean_residual": means, "shift": [None, *np.diff(means)],
        })

    shape = "location_id long, start_date date, end_date date, days int, mean_residual double, shift double"
    return residuals.select("location_id", "date", "residual").groupBy("location_id").applyInPandas(cut, shape)


def repeated_dates(requests: DataFrame) -> DataFrame:
    """Runs of dates that the same number of requests asked for, two or more.

    ``requests`` has ``location_id``, ``start_date`` and ``end_date``, both inclusive.
    The number changes only where windows start or end, so no row per date is made.
    """
    borders = F.explode(F.array(F.struct(F.col("start_date").alias("date"), F.lit(1).alias("step")), F.struct(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("step"))))
    steps = requests.select("location_id", borders.alias("b")).groupBy("location_id", "b.date").agg(F.sum("b.step").alias("step")).where("step <> 0")
    order = Window.partitionBy("location_id").orderBy("date")
    runs = steps.withColumns({"requests": F.sum("step").over(order).cast("int"), "_next": F.lead("date").over(order)}).where("requests >= 2")
    return runs.select("location_id", F.col("date").alias("start_date"), F.date_sub("_next", 1).alias("end_date"), F.datediff("_next", "date").alias("days"), "requests")
