"""Expected-result SQL (DuckDB dialect) for the storage queries, used as test oracles.

``computed_at`` holds the run time for merged rows, which no SQL can state,
so tests compare every other column.
"""

from skyledger.plans.weather_sql import STORED_HOURS_CTE

# The stored daily table merged with the daily summary of the stored hours:
# measures replaced (NULLs included), stored country kept, new keys inserted,
# keys computed under two countries rejected.
UPSERT_DAILY_SUMMARY_SQL = "WITH " + STORED_HOURS_CTE.strip() + """
, u AS (
  SELECT * FROM daily WHERE (city, date) IN (
    SELECT (city, date) FROM daily GROUP BY city, date HAVING count(DISTINCT country) = 1)),
t AS (
  SELECT DISTINCT ON (city, date) city, country, date,
    CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END AS avg_temperature,
    CASE WHEN isnan(min_temperature) THEN NULL ELSE min_temperature END AS min_temperature,
    CASE WHEN isnan(max_temperature) THEN NULL ELSE max_temperature END AS max_temperature,
    CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END AS avg_humidity,
    CASE WHEN isnan(total_precipitation) THEN NULL ELSE total_precipitation END AS total_precipitation,
    CASE WHEN isnan(avg_wind_speed) THEN NULL ELSE avg_wind_speed END AS avg_wind_speed,
    CASE WHEN isnan(max_wind_speed) THEN NULL ELSE max_wind_speed END AS max_wind_speed,
    CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END AS avg_pressure,
    CASE WHEN isnan(avg_cloud_cover) THEN NULL ELSE avg_cloud_cover END AS avg_cloud_cover,
    CASE WHEN isnan(daytime_avg_temp) THEN NULL ELSE daytime_avg_temp END AS daytime_avg_temp,
    CASE WHEN isnan(nighttime_avg_temp) THEN NULL ELSE nighttime_avg_temp END AS nighttime_avg_temp,
    computed_at
  FROM stored_daily)
SELECT coalesce(t.city, u.city) AS city, coalesce(t.country, u.country) AS country,
       coalesce(t.date, u.date) AS date,
       CASE WHEN u.city IS NOT NULL THEN u.avg_temperature ELSE t.avg_temperature END AS avg_temperature,
       CASE WHEN u.city IS NOT NULL THEN u.min_temperature ELSE t.min_temperature END AS min_temperature,
       CASE WHEN u.city IS NOT NULL THEN u.max_temperature ELSE t.max_temperature END AS max_temperature,
       CASE WHEN u.city IS NOT NULL THEN u.avg_humidity ELSE t.avg_humidity END AS avg_humidity,
       CASE WHEN u.city IS NOT NULL THEN u.total_precipitation ELSE t.total_precipitation END AS total_precipitation,
       CASE WHEN u.city IS NOT NULL THEN u.avg_wind_speed ELSE t.avg_wind_speed END AS avg_wind_speed,
       CASE WHEN u.city IS NOT NULL THEN u.max_wind_speed ELSE t.max_wind_speed END AS max_wind_speed,
       CASE WHEN u.city IS NOT NULL THEN u.avg_pressure ELSE t.avg_pressure END AS avg_pressure,
       CASE WHEN u.city IS NOT NULL THEN u.avg_cloud_cover ELSE t.avg_cloud_cover END AS avg_cloud_cover,
       CASE WHEN u.city IS NOT NULL THEN u.daytime_avg_temp ELSE t.daytime_avg_temp END AS daytime_avg_temp,
       CASE WHEN u.city IS NOT NULL THEN u.nighttime_avg_temp ELSE t.nighttime_avg_temp END AS nighttime_avg_temp,
       CASE WHEN u.city IS NULL THEN t.computed_at END AS computed_at
FROM t FULL OUTER JOIN u ON t.city = u.city AND t.date = u.date
"""

# Enriched rows of the newest batch, every feed row, no dedupe or rejection.
LATEST_BATCH_SQL = """
WITH o AS (
  SELECT seq, batch_date, city, country,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(elevation) THEN NULL ELSE elevation END AS elevation, time,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
         CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS rh,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS p,
         CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS w,
         CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END AS pr,
         CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cc
  FROM observations WHERE batch_date = (SELECT max(batch_date) FROM observations))
SELECT seq, batch_date, city, country, latitude, longitude, elevation, time,
       CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, dayname(time) AS day_of_week,
       CAST(month(time) AS INTEGER) AS month, CAST(year(time) AS INTEGER) AS year,
       hour(time) BETWEEN 6 AND 21 AS is_daytime,
       t AS temperature_celsius, (t * 9 / 5) + 32 AS temperature_fahrenheit, rh AS humidity_percent,
       p AS precipitation_mm,
       CASE WHEN p > -0.1 AND p <= 0 THEN 'None' WHEN p > 0 AND p <= 2.5 THEN 'Light'
            WHEN p > 2.5 AND p <= 7.5 THEN 'Moderate' WHEN p > 7.5 AND p <= 50 THEN 'Heavy'
            WHEN p > 50 THEN 'Extreme' END AS precipitation_category,
       w AS wind_speed_kmh,
       CASE WHEN w > 0 AND w <= 5 THEN 'Calm' WHEN w > 5 AND w <= 20 THEN 'Light'
            WHEN w > 20 AND w <= 40 THEN 'Moderate' WHEN w > 40 AND w <= 60 THEN 'Strong'
            WHEN w > 60 THEN 'Storm' END AS wind_category,
       pr AS pressure_hpa, cc AS cloud_cover_percent
FROM o
"""

# Stored hours and the batches they came in, per date.
COMPACT_HOURLY_STORE_SQL = "WITH " + STORED_HOURS_CTE.strip() + """
SELECT CAST(time AS DATE) AS date, count(*) AS rows, count(DISTINCT batch_date) AS loads FROM firsts GROUP BY 1
"""

# Stored daily values more than 0.000001 from a recompute, or NULL on one side only.
DAILY_SUMMARY_DRIFT_SQL = "WITH " + STORED_HOURS_CTE.strip() + """
, updates AS (
  SELECT * EXCLUDE (country) FROM daily WHERE (city, date) IN (
    SELECT (city, date) FROM daily GROUP BY city, date HAVING count(DISTINCT country) = 1)),
stored AS (SELECT DISTINCT ON (city, date) * EXCLUDE (country, computed_at) FROM stored_daily),
u AS (FROM updates UNPIVOT INCLUDE NULLS (new_value FOR measure IN (COLUMNS(* EXCLUDE (city, date))))),
t AS (FROM stored UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (city, date))))),
s AS (SELECT city, date, measure, CASE WHEN isnan(v) THEN NULL ELSE v END AS stored_value FROM t)
SELECT city, date, measure, stored_value, new_value FROM s JOIN u USING (city, date, measure)
WHERE (stored_value IS NULL) <> (new_value IS NULL) OR abs(stored_value - new_value) > 0.000001
"""

# Every date of the history per location, less the stored ones, grouped into unbroken runs.
BACKFILL_REQUESTS_SQL = "WITH " + STORED_HOURS_CTE.strip() + """
, calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM hourly),
missing AS (
  SELECT l.*, c.date, c.date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY c.date) AS INTEGER) AS run
  FROM locations l, calendar c
  WHERE length(l.name) <= 100 AND length(l.country) <= 100
    AND NOT EXISTS (SELECT 1 FROM hourly h WHERE h.city = l.name AND h.date = c.date))
SELECT location_id, name AS city, country, latitude, longitude,
       min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY location_id, name, country, latitude, longitude, run
"""
