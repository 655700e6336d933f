"""Reports over the hourly and daily tables: overviews, rankings, matrices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact_mean
from skyledger.schemas import PRECIPITATION_LABELS, WIND_LABELS


def dataset_overview(hourly: DataFrame, daily: DataFrame, approx: bool = False) -> DataFrame:
    """Hourly rows, daily rows, distinct cities and the first and last date.

    With ``approx`` the city count is a HyperLogLog++ estimate (about 1%
    relative standard error), which needs no shuffle of city names.
    """
    cities = (
        F.approx_count_distinct("city", 0.01).cast("double").alias("cities_estimate")
        if approx
        else F.count_distinct("city").alias("cities")
    )
    h = hourly.agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        cities,
        F.to_date(F.min("time")).alias("first_date"),
        F.to_date(F.max("time")).alias("last_date"),
    )
    d = daily.agg(F.count(F.lit(1)).alias("daily_rows"))
    return one_row(h, d).select("hourly_rows", "daily_rows", h.columns[1], "first_date", "last_date")


def one_row(*parts: DataFrame) -> DataFrame:
    """Side-by-side columns of several one-row aggregates, as one row.

    Each part is stacked with the others' columns NULL, then ``max`` picks
    the single non-NULL value per column; no join is planned.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def distinct_values(df: DataFrame, column: str = "city") -> DataFrame:
    return df.select(column).distinct()


def correlation_matrix(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of columns.

    ``columns`` maps a label to a column name. Each pair uses only rows where
    both values are present; a pair with fewer than two rows or a zero
    variance gives NULL instead of an error. A column correlates with itself at
    exactly 1.0. All pairs are aggregated over the same rows in one pass, and the
    single row of moments is then unfolded into cells. ``covar_pop`` and
    ``var_pop`` use streaming updates, which stay accurate for large offsets
    such as pressure, unlike raw moment sums.
    """
    values = {label: F.col(column).cast("double") for label, column in columns.items()}
    moments, cells = [], []
    for (i, a), (j, b) in combinations_with_replacement(enumerate(values), 2):
        x, y = F.when(values[b].isNotNull(), values[a]), F.when(values[a].isNotNull(), values[b])
        n, vx, vy, c = (f"{kind}_{i}_{j}" for kind in ("n", "vx", "vy", "c"))
        moments += [F.count(x).alias(n), F.var_pop(x).alias(vx)]
        defined = (F.col(n) >= 2) & (F.col(vx) > 0)
        if a == b:
            cells.append((a, b, F.when(defined, F.lit(1.0))))
            continue
        moments += [F.var_pop(y).alias(vy), F.covar_pop(x, y).alias(c)]
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(c) / F.sqrt(F.col(vx) * F.col(vy))))
        corr = F.when(defined & (F.col(vy) > 0), r)
        cells += [(a, b, corr), (b, a, corr)]
    rows = [F.struct(F.lit(a).alias("row_measure"), F.lit(b).alias("col_measure"), r.alias("corr")) for a, b, r in cells]
    return df.agg(*moments).select(F.inline(F.array(*rows)))


def class_distribution(
    df: DataFrame,
    by: str,
    column: str,
    labels: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Hours per ``by`` in each class, one zero-filled column per label.

    Conditional counts in a single aggregation, so no pivot value scan is
    needed and absent classes still get their column. Rows whose class is
    NULL count nowhere; groups without any classified row are left out.
    """
    cls = F.col(column)
    return (
        df.filter(cls.isNotNull())
        .groupBy(by)
        .agg(*[F.count_if(cls == F.lit(l)).alias(n) for l, n in zip(labels, names)])
    )


def wind_distribution(hourly: DataFrame) -> DataFrame:
    return class_distribution(
        hourly, "city", "wind_category", WIND_LABELS,
        ["calm", "light", "moderate", "strong", "storm"],
    )


def precipitation_distribution(hourly: DataFrame) -> DataFrame:
    return class_distribution(
        hourly, "city", "precipitation_category", PRECIPITATION_LABELS,
        ["dry", "light", "moderate", "heavy", "extreme"],
    )


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed distributedly.

    Rows are range-partitioned by the order, numbered within their
    partition, and shifted by the row counts of all earlier partitions. Only
    one count per partition is combined, so no task ever holds the whole
    table, however many rows it has. The partitioned rows are checkpointed:
    range bounds come from a sample, so rows and counts must be of one evaluation.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    # One row per partition: a table bounded by the partition count.
    placed = local.join(F.broadcast(offsets), "_pid", "inner")
    return placed.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_pid", "_local", "_offset"
    )


def leaderboard(df: DataFrame, order: Column, out: str = "position") -> DataFrame:
    """Adds a 1-based position by ``order``, ties broken by city (binary order)."""
    return global_position(df, [order, F.col("city").asc()], out)


def city_avg_temperature(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("city").agg(F.avg("avg_temperature").alias("avg_temperature"))
    return leaderboard(agg, F.col("avg_temperature").desc_nulls_last())


def city_total_precipitation(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("city").agg(
        F.coalesce(F.sum("total_precipitation"), F.lit(0.0)).alias("total_precipitation")
    )
    return leaderboard(agg, F.col("total_precipitation").desc_nulls_last())


def city_day_night(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("city").agg(
        F.avg("daytime_avg_temp").alias("daytime"),
        F.avg("nighttime_avg_temp").alias("nighttime"),
    )
    return leaderboard(agg, F.col("daytime").desc_nulls_last())


def place_rollup(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Days, mean of daily means, total and peak measures over daily rows."""
    return daily.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.coalesce(F.sum("total_precipitation"), F.lit(0.0)).alias("total_precipitation"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )


def monthly_city_climate(daily: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per city and calendar month: days, means, totals, peaks and anomalous days."""
    by = ["city", "year", "month"]
    months = daily.withColumns({"year": F.year("date"), "month": F.month("date")})
    roll = place_rollup(months, by)
    anomalies = (
        analytics.filter(F.col("is_anomaly"))
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("anomaly_days"))
    )
    return roll.join(anomalies, by, "left").select(
        "city", "year", "month", "days", "avg_temperature", "total_precipitation",
        "max_wind_speed", F.coalesce("anomaly_days", F.lit(0)).cast("bigint").alias("anomaly_days"),
    )


def trailing_week_report(daily: DataFrame, anchor: Column, lag: int = 0) -> DataFrame:
    """Per city over the seven days ending ``lag`` days before ``anchor``."""
    end = F.date_sub(anchor, lag)
    start = F.date_sub(end, 6)
    inside = daily.filter(F.col("date").between(start, end))
    return place_rollup(inside, ["city"])


def city_trend(daily: DataFrame, city: str) -> DataFrame:
    """One city's daily means in date order with a 1-based day index."""
    one = daily.filter(F.col("city") == F.lit(city))
    w = Window.partitionBy("city").orderBy("date", "country")
    return one.select(
        "country", "date", "avg_temperature", F.row_number().over(w).cast("int").alias("day_index")
    )


def hottest_per_day(ranked: DataFrame) -> DataFrame:
    return ranked.filter(
        (F.col("temperature_rank") == 1) & F.col("avg_temperature").isNotNull()
    ).select("date", "city", "country", "avg_temperature")


def anomaly_report(analytics: DataFrame, daily: DataFrame) -> DataFrame:
    """Anomalous city-days with their daily summary and z-score on the rounded baseline."""
    keys = ["city", "country", "date"]
    flagged = analytics.filter(F.col("is_anomaly"))
    d = daily.select(*keys, "min_temperature", "max_temperature", "total_precipitation", "max_wind_speed")
    sd = F.col("city_stddev_temp")
    z = F.when(sd != 0, (F.col("avg_temperature") - F.col("city_mean_temp")) / sd)
    return flagged.join(d, keys, "inner").select(
        *keys, "avg_temperature", "min_temperature", "max_temperature", "total_precipitation",
        "max_wind_speed", "city_mean_temp", "city_stddev_temp", z.alias("z"),
        F.when(F.col("avg_temperature") > F.col("city_mean_temp"), "hot").otherwise("cold").alias("direction"),
    )


def city_report_card(
    daily: DataFrame, hourly_wind: DataFrame, analytics: DataFrame
) -> DataFrame:
    """One row per city joining the city reports; every side is per-city small."""
    base = daily.groupBy("city").agg(
        F.avg("avg_temperature").alias("avg_temperature"),
        F.coalesce(F.sum("total_precipitation"), F.lit(0.0)).alias("total_precipitation"),
        F.avg("daytime_avg_temp").alias("daytime"),
        F.avg("nighttime_avg_temp").alias("nighttime"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    anomalies = analytics.groupBy("city").agg(F.count_if(F.col("is_anomaly")).alias("anomaly_days"))
    wind_cols = ["calm", "light", "moderate", "strong", "storm"]
    out = base.join(hourly_wind, "city", "left").join(anomalies, "city", "left")
    return out.select(
        "city", "avg_temperature", "total_precipitation", "daytime", "nighttime",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in wind_cols],
        F.coalesce("anomaly_days", F.lit(0)).cast("bigint").alias("anomaly_days"),
        "first_date", "last_date",
    )


def daily_sketches(hourly: DataFrame, k: int = 1024) -> DataFrame:
    """A mergeable quantile summary of each city's temperatures per date.

    ``k`` bounds the size of a summary and the error of what is merged from it:
    about 0.3 percentage points in rank for 1024. Several summaries of one date,
    as from late hours, merge like those of several dates.
    """
    known = hourly.where("temperature_celsius IS NOT NULL")
    return known.groupBy("city", "date").agg(F.kll_sketch_agg_double("temperature_celsius", F.lit(k)).alias("sketch"))


def percentiles(sketches: DataFrame, by: list[str], percents: Sequence[int] = (5, 50, 95)) -> DataFrame:
    """Percentiles of temperature over any rows of ``daily_sketches``, with the number of hours behind them."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("_all"))
    found = [F.kll_sketch_get_quantile_double("_all", F.lit(p / 100)).alias(f"p{p:02}") for p in percents]
    return merged.select(*by, F.kll_sketch_get_n_double("_all").alias("hours"), *found)


#: Columns that define the groups of each level of the climate report.
CLIMATE_LEVELS = {"city": ["city", "country"], "country": ["country"], "month": ["year", "month"], "country_month": ["country", "year", "month"], "all": []}


def climate_subtotals(hourly: DataFrame) -> DataFrame:
    """Climate of each city, country, month, country and month, and of all, in one pass over grouping sets.

    Every day of a place weighs the same. Days are first summed up by place and month,
    so the levels are made from few rows.
    """
    days = hourly.groupBy("city", "country", "date").agg(
        exact_mean("temperature_celsius").alias("t"), F.sum("precipitation_mm").alias("rain"), F.max("wind_speed_kmh").alias("wind")
    )
    months = days.groupBy("city", "country", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("days"), F.count("t").alias("known"), F.sum("t").alias("t"), F.sum("rain").alias("rain"), F.max("wind").alias("wind")
    )
    groups = ["city", "country", "year", "month"]
    # The place is counted by a copy, as grouping columns are NULL above their level.
    months = months.withColumn("place", F.struct("city", "country"))
    # grouping() is 1 for a column that does not define the group.
    level = F.concat(*[F.grouping(c).cast("string") for c in groups])
    names = {"".join(str(int(c not in own)) for c in groups): name for name, own in CLIMATE_LEVELS.items()}
    name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    found = months.groupingSets([[F.col(c) for c in own] for own in CLIMATE_LEVELS.values()], *groups).agg(
        level.alias("_level"), F.count_distinct("place").alias("places"), F.sum("days").alias("days"),
        (F.sum("t") / F.nullif(F.sum("known"), F.lit(0))).alias("avg_temperature"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("total_precipitation"), F.max("wind").alias("max_wind_speed"),
    )
    return found.select(name[F.col("_level")].alias("level"), *groups, "places", "days", "avg_temperature", "total_precipitation", "max_wind_speed")
