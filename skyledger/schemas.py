"""Column names, table schemas and class edges shared by every job.

The hourly readings keep the weather API's names in the raw feed and the raw
table, and unit-bearing names once enriched.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Reading names as the weather API delivers them, in request order.
API_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pressure_msl",
    "cloud_cover",
]

# API name -> unit-bearing name used by the enriched hourly table.
MEASURE_RENAMES = {
    "temperature_2m": "temperature_celsius",
    "relative_humidity_2m": "humidity_percent",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "pressure_msl": "pressure_hpa",
    "cloud_cover": "cloud_cover_percent",
}

# Comma-joined variable list sent with every request.
HOURLY_VARIABLES = ",".join(API_MEASURES)

# Wind classes in km/h: (0,5] Calm, (5,20] Light, (20,40] Moderate,
# (40,60] Strong, above 60 Storm. Open on the left, closed on the right.
WIND_EDGES = [0.0, 5.0, 20.0, 40.0, 60.0, float("inf")]
WIND_LABELS = ["Calm", "Light", "Moderate", "Strong", "Storm"]

# Precipitation classes in mm: (-0.1,0] None (the text), (0,2.5] Light,
# (2.5,7.5] Moderate, (7.5,50] Heavy, above 50 Extreme.
PRECIPITATION_EDGES = [-0.1, 0.0, 2.5, 7.5, 50.0, float("inf")]
PRECIPITATION_LABELS = ["None", "Light", "Moderate", "Heavy", "Extreme"]

# Daytime runs from 06:00 to 21:59 local time (hours 6 to 21 inclusive).
DAYTIME_FIRST_HOUR = 6
DAYTIME_LAST_HOUR = 21

# VARCHAR limit on place names in the stored tables, in characters.
NAME_MAX_LENGTH = 100

PLACE_COLUMNS = ["city", "country", "latitude", "longitude", "elevation"]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in API_MEASURES]
)
OBSERVATION_COLUMNS = OBSERVATION_SCHEMA.fieldNames()

RAW_WEATHER_COLUMNS = PLACE_COLUMNS + ["time"] + API_MEASURES

HOURLY_COLUMNS = PLACE_COLUMNS + [
    "time",
    "date",
    "hour",
    "day_of_week",
    "month",
    "year",
    "is_daytime",
    "temperature_celsius",
    "temperature_fahrenheit",
    "humidity_percent",
    "precipitation_mm",
    "precipitation_category",
    "wind_speed_kmh",
    "wind_category",
    "pressure_hpa",
    "cloud_cover_percent",
]

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_daytime", T.BooleanType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("temperature_fahrenheit", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("precipitation_category", T.StringType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("wind_category", T.StringType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("cloud_cover_percent", T.DoubleType()),
    ]
)

DAILY_MEASURES = [
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_humidity",
    "total_precipitation",
    "avg_wind_speed",
    "max_wind_speed",
    "avg_pressure",
    "avg_cloud_cover",
    "daytime_avg_temp",
    "nighttime_avg_temp",
]
DAILY_COLUMNS = ["city", "country", "date"] + DAILY_MEASURES
STORED_DAILY_COLUMNS = DAILY_COLUMNS + ["computed_at"]

ANALYTICS_COLUMNS = [
    "city",
    "country",
    "date",
    "avg_temperature",
    "rolling_avg_7d",
    "temperature_rank",
    "city_mean_temp",
    "city_stddev_temp",
    "is_anomaly",
]

# Schema of a weather API response body; humidity and cloud cover arrive as
# JSON integers and are read straight into doubles.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in API_MEASURES]
            ),
        ),
    ]
)
