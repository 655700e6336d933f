"""Named queries by location record: the rebuilt hourly table, nearby places and request windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import date_window, exact_mean
from skyledger.operators import places as P
from skyledger.operators.enrich import enrich
from skyledger.operators.feed import nan_as_null
from skyledger.operators.keyed import first_per_hour
from skyledger.plans.hourly import ARRIVAL_ORDER, clustered_by_date
from skyledger.schemas import HOURLY_COLUMNS
from skyledger.session import new_workspace
from skyledger.sources.tables import read_observations, read_table


def rebuild_by_location(feed: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hourly table keyed by (location_id, time), and the rows set aside with their reason."""
    assigned = P.assign_locations(nan_as_null(feed), locations)
    first = first_per_hour(assigned.where("reason IS NULL").drop("reason"), "location_id", ARRIVAL_ORDER)
    named = first.drop("city", "country").join(locations.select("location_id", F.col("name").alias("city"), "country"), "location_id")
    return enrich(named, keep=["location_id"]), assigned.where("reason IS NOT NULL").drop("location_id")


def hourly_history_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes both tables and returns the rebuilt one."""
    root = new_workspace(spark, "hourly_history_by_location")
    hours, aside = rebuild_by_location(read_observations(spark, tables_dir), read_table(spark, tables_dir, "locations"))
    clustered_by_date(hours).write.partitionBy("date").parquet(f"{root}/weather_hourly")
    aside.write.parquet(f"{root}/set_aside")
    return spark.read.schema(hours.schema).parquet(f"{root}/weather_hourly").select("location_id", *HOURLY_COLUMNS)


def _residuals(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Daily means by location against those of nearby places; the means are stored, as they are used three times."""
    path = f"{new_workspace(spark, job)}/daily_mean"
    locations = read_table(spark, tables_dir, "locations")
    feed = read_observations(spark, tables_dir).select("seq", "received_at", "city", "country", "latitude", "longitude", "elevation", "time", "temperature_2m")
    hours, _ = rebuild_by_location(feed, locations)
    hours.groupBy("location_id", "date").agg(exact_mean("temperature_celsius").alias("value")).where("value IS NOT NULL").write.parquet(path)
    daily = spark.read.parquet(path)
    known = locations.join(daily.select("location_id").distinct(), "location_id", "left_semi")
    return P.nearby_residuals(daily, P.nearest_places(known))


def nearby_place_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a place's temperature departs from its usual difference to nearby places."""
    names = read_table(spark, tables_dir, "locations").select("location_id", F.col("name").alias("city"))
    found = _residuals(spark, tables_dir, "nearby_place_check").join(names, "location_id")
    return found.select("location_id", "city", "date", "neighbours", "residual", "deviation", "is_suspect")


def lasting_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between lasting shifts of a place's temperature against nearby places."""
    return P.lasting_shifts(_residuals(spark, tables_dir, "lasting_shifts"))


def repeated_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods that several requests for a location asked for; retries of a request count once."""
    start, end = date_window("anchor_date", "lag")
    runs = read_table(spark, tables_dir, "fetch_runs").select("run_id", start.alias("start_date"), end.alias("end_date"))
    requests = read_table(spark, tables_dir, "responses").select("run_id", "location_id").distinct().join(runs, "run_id")
    names = read_table(spark, tables_dir, "locations").select("location_id", F.col("name").alias("city"))
    found = P.repeated_dates(requests).join(names, "location_id")
    return found.select("location_id", "city", "start_date", "end_date", "days", "requests")
