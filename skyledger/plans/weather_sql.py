"""Expected-result SQL (DuckDB dialect) for the weather queries, used as test oracles.

Each constant states in plain SQL what the matching query in ``weather``
returns, over views named after the tables (``observations``, ...). They
are never run by the library itself.
"""

# Accepted feed rows (NaN as NULL, NOT NULL and 100-character rules), the
# first delivery of each (city, time) by received_at and seq,
# and its enriched form.
STORED_HOURS_CTE = """
obs AS (
  SELECT seq, batch_date, received_at, city, country,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(elevation) THEN NULL ELSE elevation END AS elevation,
         time,
         CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
         CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
         CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END AS pressure_msl,
         CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover
  FROM observations),
accepted AS (
  SELECT * FROM obs
  WHERE city IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND time IS NOT NULL
    AND length(city) <= 100 AND length(country) <= 100),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY received_at, seq) AS rn
    FROM accepted) WHERE rn = 1),
hourly AS (
  SELECT city, country, latitude, longitude, elevation, time,
         CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, dayname(time) AS day_of_week,
         CAST(month(time) AS INTEGER) AS month, CAST(year(time) AS INTEGER) AS year,
         hour(time) BETWEEN 6 AND 21 AS is_daytime,
         temperature_2m AS temperature_celsius,
         (temperature_2m * 9 / 5) + 32 AS temperature_fahrenheit,
         relative_humidity_2m AS humidity_percent,
         precipitation AS precipitation_mm,
         CASE WHEN precipitation > -0.1 AND precipitation <= 0 THEN 'None'
              WHEN precipitation > 0 AND precipitation <= 2.5 THEN 'Light'
              WHEN precipitation > 2.5 AND precipitation <= 7.5 THEN 'Moderate'
              WHEN precipitation > 7.5 AND precipitation <= 50 THEN 'Heavy'
              WHEN precipitation > 50 THEN 'Extreme' END AS precipitation_category,
         wind_speed_10m AS wind_speed_kmh,
         CASE WHEN wind_speed_10m > 0 AND wind_speed_10m <= 5 THEN 'Calm'
              WHEN wind_speed_10m > 5 AND wind_speed_10m <= 20 THEN 'Light'
              WHEN wind_speed_10m > 20 AND wind_speed_10m <= 40 THEN 'Moderate'
              WHEN wind_speed_10m > 40 AND wind_speed_10m <= 60 THEN 'Strong'
              WHEN wind_speed_10m > 60 THEN 'Storm' END AS wind_category,
         pressure_msl AS pressure_hpa,
         cloud_cover AS cloud_cover_percent
  FROM firsts),
daily AS (
  SELECT city, country, date,
         CAST(avg(CAST(temperature_celsius AS DECIMAL(38, 10))) AS DOUBLE) AS avg_temperature,
         min(temperature_celsius) AS min_temperature,
         max(temperature_celsius) AS max_temperature, avg(humidity_percent) AS avg_humidity,
         sum(precipitation_mm) AS total_precipitation, avg(wind_speed_kmh) AS avg_wind_speed,
         max(wind_speed_kmh) AS max_wind_speed, avg(pressure_hpa) AS avg_pressure,
         avg(cloud_cover_percent) AS avg_cloud_cover,
         avg(CASE WHEN is_daytime THEN temperature_celsius END) AS daytime_avg_temp,
         avg(CASE WHEN NOT is_daytime THEN temperature_celsius END) AS nighttime_avg_temp
  FROM hourly GROUP BY city, country, date),
analytics AS (
  SELECT city, country, date, avg_temperature,
         CAST(round(CAST(r7 AS DECIMAL(28, 9)), 2) AS DOUBLE) AS rolling_avg_7d,
         CAST(rk AS INTEGER) AS temperature_rank,
         CAST(round(CAST(m AS DECIMAL(28, 9)), 2) AS DOUBLE) AS city_mean_temp,
         CAST(round(CAST(s AS DECIMAL(28, 9)), 2) AS DOUBLE) AS city_stddev_temp,
         abs(avg_temperature - CAST(round(CAST(m AS DECIMAL(28, 9)), 2) AS DOUBLE))
           > 2 * CAST(round(CAST(s AS DECIMAL(28, 9)), 2) AS DOUBLE) AS is_anomaly
  FROM (SELECT *,
          avg(avg_temperature) OVER (PARTITION BY city ORDER BY date, country
                                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
          dense_rank() OVER (PARTITION BY date ORDER BY avg_temperature DESC NULLS LAST) AS rk,
          avg(avg_temperature) OVER (PARTITION BY city) AS m,
          stddev_samp(avg_temperature) OVER (PARTITION BY city) AS s
        FROM (SELECT city, country, date, avg_temperature FROM daily)))
"""


def _with(select: str) -> str:
    return "WITH " + STORED_HOURS_CTE.strip() + "\n" + select.strip()


ENRICH_HOURLY_SQL = _with("SELECT * FROM hourly")

RAW_WEATHER_TABLE_SQL = _with(
    "SELECT city, country, latitude, longitude, elevation, time, temperature_2m, "
    "relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl, cloud_cover FROM firsts"
)

DAILY_SUMMARY_SQL = _with("SELECT * FROM daily")

DAILY_MEAN_SQL = _with("SELECT city, country, date, avg_temperature FROM daily")

CITY_ANALYTICS_SQL = _with("SELECT * FROM analytics")

CITY_ANALYTICS_BY_COUNTRY_SQL = _with("""
SELECT city, country, date, avg_temperature,
       CAST(round(CAST(r7 AS DECIMAL(28, 9)), 2) AS DOUBLE) AS rolling_avg_7d,
       CAST(rk AS INTEGER) AS temperature_rank,
       CAST(round(CAST(m AS DECIMAL(28, 9)), 2) AS DOUBLE) AS city_mean_temp,
       CAST(round(CAST(s AS DECIMAL(28, 9)), 2) AS DOUBLE) AS city_stddev_temp,
       abs(avg_temperature - CAST(round(CAST(m AS DECIMAL(28, 9)), 2) AS DOUBLE))
         > 2 * CAST(round(CAST(s AS DECIMAL(28, 9)), 2) AS DOUBLE) AS is_anomaly
FROM (SELECT *,
        avg(avg_temperature) OVER (PARTITION BY city, country ORDER BY date
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
        dense_rank() OVER (PARTITION BY date ORDER BY avg_temperature DESC NULLS LAST) AS rk,
        avg(avg_temperature) OVER (PARTITION BY city, country) AS m,
        stddev_samp(avg_temperature) OVER (PARTITION BY city, country) AS s
      FROM daily)
""")

ROLLING_AVERAGE_SQL = _with(
    "SELECT city, country, date, avg_temperature, rolling_avg_7d FROM analytics"
)

TEMPERATURE_RANK_SQL = _with(
    "SELECT city, country, date, avg_temperature, temperature_rank FROM analytics"
)

ANOMALY_FLAGS_SQL = _with(
    "SELECT city, country, date, avg_temperature, city_mean_temp, city_stddev_temp, is_anomaly FROM analytics"
)

HOTTEST_CITY_PER_DAY_SQL = _with(
    "SELECT date, city, country, avg_temperature FROM analytics "
    "WHERE temperature_rank = 1 AND avg_temperature IS NOT NULL"
)

ANOMALY_REPORT_SQL = _with("""
SELECT a.city, a.country, a.date, a.avg_temperature, d.min_temperature, d.max_temperature,
       d.total_precipitation, d.max_wind_speed, a.city_mean_temp, a.city_stddev_temp,
       CASE WHEN a.city_stddev_temp <> 0
            THEN (a.avg_temperature - a.city_mean_temp) / a.city_stddev_temp END AS z,
       CASE WHEN a.avg_temperature > a.city_mean_temp THEN 'hot' ELSE 'cold' END AS direction
FROM analytics a JOIN daily d USING (city, country, date)
WHERE a.is_anomaly
""")

DATASET_OVERVIEW_SQL = _with("""
SELECT (SELECT count(*) FROM hourly) AS hourly_rows, (SELECT count(*) FROM daily) AS daily_rows,
       (SELECT count(DISTINCT city) FROM hourly) AS cities,
       (SELECT CAST(min(time) AS DATE) FROM hourly) AS first_date,
       (SELECT CAST(max(time) AS DATE) FROM hourly) AS last_date
""")

DISTINCT_CITIES_SQL = _with("SELECT DISTINCT city FROM hourly")

CORRELATION_MATRIX_SQL = _with("""
, m AS (
  SELECT * FROM (VALUES ('temperature', 1), ('humidity', 2), ('precipitation', 3),
                        ('wind_speed', 4), ('pressure', 5), ('cloud_cover', 6)) AS t(label, idx)),
v AS (
  SELECT h.rowid AS r, m.label, m.idx,
         CASE m.idx WHEN 1 THEN temperature_celsius WHEN 2 THEN humidity_percent
                    WHEN 3 THEN precipitation_mm WHEN 4 THEN wind_speed_kmh
                    WHEN 5 THEN pressure_hpa ELSE cloud_cover_percent END AS x
  FROM (SELECT row_number() OVER () AS rowid, * FROM hourly) h CROSS JOIN m)
SELECT a.label AS row_measure, b.label AS col_measure,
       CASE WHEN count(a.x * b.x) >= 2 AND var_pop(a.x) FILTER (WHERE b.x IS NOT NULL) > 0
                 AND var_pop(b.x) FILTER (WHERE a.x IS NOT NULL) > 0
            THEN corr(a.x, b.x) END AS corr
FROM v a JOIN v b ON a.r = b.r
GROUP BY 1, 2
""")

WIND_DISTRIBUTION_SQL = _with("""
SELECT city, count(*) FILTER (WHERE wind_category = 'Calm') AS calm,
       count(*) FILTER (WHERE wind_category = 'Light') AS light,
       count(*) FILTER (WHERE wind_category = 'Moderate') AS moderate,
       count(*) FILTER (WHERE wind_category = 'Strong') AS strong,
       count(*) FILTER (WHERE wind_category = 'Storm') AS storm
FROM hourly WHERE wind_category IS NOT NULL GROUP BY city
""")

PRECIPITATION_DISTRIBUTION_SQL = _with("""
SELECT city, count(*) FILTER (WHERE precipitation_category = 'None') AS dry,
       count(*) FILTER (WHERE precipitation_category = 'Light') AS light,
       count(*) FILTER (WHERE precipitation_category = 'Moderate') AS moderate,
       count(*) FILTER (WHERE precipitation_category = 'Heavy') AS heavy,
       count(*) FILTER (WHERE precipitation_category = 'Extreme') AS extreme
FROM hourly WHERE precipitation_category IS NOT NULL GROUP BY city
""")

MONTHLY_CITY_CLIMATE_SQL = _with("""
, m AS (
  SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         count(*) AS days, avg(avg_temperature) AS avg_temperature,
         coalesce(sum(total_precipitation), 0.0) AS total_precipitation,
         max(max_wind_speed) AS max_wind_speed
  FROM daily GROUP BY ALL),
an AS (
  SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         count(*) AS anomaly_days
  FROM analytics WHERE is_anomaly GROUP BY ALL)
SELECT m.*, coalesce(an.anomaly_days, 0) AS anomaly_days
FROM m LEFT JOIN an USING (city, year, month)
""")

TRAILING_WEEK_CITY_REPORT_SQL = _with("""
SELECT city, count(*) AS days, avg(avg_temperature) AS avg_temperature,
       coalesce(sum(total_precipitation), 0.0) AS total_precipitation,
       max(max_wind_speed) AS max_wind_speed
FROM daily
WHERE date BETWEEN (SELECT max(date) FROM daily) - 6 AND (SELECT max(date) FROM daily)
GROUP BY city
""")

CITY_AVG_TEMPERATURE_SQL = _with("""
SELECT city, t AS avg_temperature,
       CAST(row_number() OVER (ORDER BY t DESC NULLS LAST, city) AS INTEGER) AS position
FROM (SELECT city, avg(avg_temperature) AS t FROM daily GROUP BY city)
""")

CITY_TOTAL_PRECIPITATION_SQL = _with("""
SELECT city, p AS total_precipitation,
       CAST(row_number() OVER (ORDER BY p DESC, city) AS INTEGER) AS position
FROM (SELECT city, coalesce(sum(total_precipitation), 0.0) AS p FROM daily GROUP BY city)
""")

CITY_DAY_NIGHT_SQL = _with("""
SELECT city, daytime, nighttime,
       CAST(row_number() OVER (ORDER BY daytime DESC NULLS LAST, city) AS INTEGER) AS position
FROM (SELECT city, avg(daytime_avg_temp) AS daytime, avg(nighttime_avg_temp) AS nighttime
      FROM daily GROUP BY city)
""")

CITY_REPORT_CARD_SQL = _with("""
, w AS (
  SELECT city, count(*) FILTER (WHERE wind_category = 'Calm') AS calm,
         count(*) FILTER (WHERE wind_category = 'Light') AS light,
         count(*) FILTER (WHERE wind_category = 'Moderate') AS moderate,
         count(*) FILTER (WHERE wind_category = 'Strong') AS strong,
         count(*) FILTER (WHERE wind_category = 'Storm') AS storm
  FROM hourly WHERE wind_category IS NOT NULL GROUP BY city),
base AS (
  SELECT city, avg(avg_temperature) AS avg_temperature,
         coalesce(sum(total_precipitation), 0.0) AS total_precipitation,
         avg(daytime_avg_temp) AS daytime, avg(nighttime_avg_temp) AS nighttime,
         min(date) AS first_date, max(date) AS last_date
  FROM daily GROUP BY city),
an AS (SELECT city, count(*) FILTER (WHERE is_anomaly) AS anomaly_days FROM analytics GROUP BY city)
SELECT b.city, b.avg_temperature, b.total_precipitation, b.daytime, b.nighttime,
       coalesce(w.calm, 0) AS calm, coalesce(w.light, 0) AS light, coalesce(w.moderate, 0) AS moderate,
       coalesce(w.strong, 0) AS strong, coalesce(w.storm, 0) AS storm,
       coalesce(an.anomaly_days, 0) AS anomaly_days, b.first_date, b.last_date
FROM base b LEFT JOIN w USING (city) LEFT JOIN an USING (city)
""")

CITY_TEMPERATURE_TREND_SQL = _with("""
SELECT country, date, avg_temperature,
       CAST(row_number() OVER (ORDER BY date, country) AS INTEGER) AS day_index
FROM daily WHERE city = 'Valmora'
""")

HOURLY_COVERAGE_SQL = _with("""
SELECT city, date, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(temperature_celsius) AS INTEGER) AS temperature_hours,
       min(hour) AS first_hour, max(hour) AS last_hour, count(*) = 24 AS complete
FROM hourly GROUP BY city, date
""")

NULL_PROFILE_SQL = """
SELECT batch_date, count(*) AS rows,
       sum((seq IS NULL)::INT + (batch_date IS NULL)::INT + (received_at IS NULL)::INT
           + (city IS NULL)::INT + (country IS NULL)::INT
           + coalesce(isnan(latitude), true)::INT + coalesce(isnan(longitude), true)::INT
           + coalesce(isnan(elevation), true)::INT + (time IS NULL)::INT
           + coalesce(isnan(temperature_2m), true)::INT + coalesce(isnan(relative_humidity_2m), true)::INT
           + coalesce(isnan(precipitation), true)::INT + coalesce(isnan(wind_speed_10m), true)::INT
           + coalesce(isnan(pressure_msl), true)::INT + coalesce(isnan(cloud_cover), true)::INT) AS null_cells,
       count(*) FILTER (WHERE coalesce(isnan(temperature_2m), true)) AS temperature_nulls,
       count(*) FILTER (WHERE coalesce(isnan(relative_humidity_2m), true)) AS humidity_nulls,
       count(*) FILTER (WHERE coalesce(isnan(precipitation), true)) AS precipitation_nulls,
       count(*) FILTER (WHERE coalesce(isnan(wind_speed_10m), true)) AS wind_nulls,
       count(*) FILTER (WHERE coalesce(isnan(pressure_msl), true)) AS pressure_nulls,
       count(*) FILTER (WHERE coalesce(isnan(cloud_cover), true)) AS cloud_nulls
FROM observations GROUP BY batch_date
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT * FROM (VALUES
  ('not_null', 'city', (SELECT count(*) FROM observations WHERE city IS NULL)),
  ('not_null', 'country', (SELECT count(*) FROM observations WHERE country IS NULL)),
  ('not_null', 'latitude', (SELECT count(*) FROM observations WHERE latitude IS NULL OR isnan(latitude))),
  ('not_null', 'longitude', (SELECT count(*) FROM observations WHERE longitude IS NULL OR isnan(longitude))),
  ('not_null', 'time', (SELECT count(*) FROM observations WHERE time IS NULL)),
  ('max_length', 'city', (SELECT count(*) FROM observations WHERE length(city) > 100)),
  ('max_length', 'country', (SELECT count(*) FROM observations WHERE length(country) > 100)),
  ('unique', 'city,time', (SELECT count(*) FROM (SELECT city, time FROM observations
                            GROUP BY city, time HAVING count(DISTINCT seq) > 1)))
) AS t(rule, column_name, violations)
"""

DROPPED_REVISIONS_SQL = _with("""
, later AS (
  SELECT a.*, f.seq AS kseq,
         f.temperature_2m AS k1, f.relative_humidity_2m AS k2, f.precipitation AS k3,
         f.wind_speed_10m AS k4, f.pressure_msl AS k5, f.cloud_cover AS k6
  FROM (SELECT DISTINCT * FROM accepted) a JOIN firsts f USING (city, time)
  WHERE a.seq <> f.seq)
SELECT city, count(*) AS later_rows,
       count(*) FILTER (WHERE temperature_2m IS DISTINCT FROM k1 OR relative_humidity_2m IS DISTINCT FROM k2
         OR precipitation IS DISTINCT FROM k3 OR wind_speed_10m IS DISTINCT FROM k4
         OR pressure_msl IS DISTINCT FROM k5 OR cloud_cover IS DISTINCT FROM k6) AS differing_rows,
       count(*) FILTER (WHERE (temperature_2m IS DISTINCT FROM k1 OR relative_humidity_2m IS DISTINCT FROM k2
         OR precipitation IS DISTINCT FROM k3 OR wind_speed_10m IS DISTINCT FROM k4
         OR pressure_msl IS DISTINCT FROM k5 OR cloud_cover IS DISTINCT FROM k6)
         AND ((k1 IS NULL AND temperature_2m IS NOT NULL) OR (k2 IS NULL AND relative_humidity_2m IS NOT NULL)
           OR (k3 IS NULL AND precipitation IS NOT NULL) OR (k4 IS NULL AND wind_speed_10m IS NOT NULL)
           OR (k5 IS NULL AND pressure_msl IS NOT NULL) OR (k6 IS NULL AND cloud_cover IS NOT NULL))) AS filled_rows
FROM later GROUP BY city
""")

LATE_ARRIVALS_SQL = _with("""
SELECT a.city, count(*) AS late_rows, count(*) FILTER (WHERE a.seq = f.seq) AS new_hours,
       CAST(max(a.batch_date - CAST(a.time AS DATE)) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM accepted) a LEFT JOIN firsts f USING (city, time)
WHERE a.batch_date - CAST(a.time AS DATE) > 7
GROUP BY a.city
""")

REPEATED_WALL_CLOCK_HOURS_SQL = _with("""
SELECT r.city, r.time, count(*) AS deliveries, any_value(f.temperature_2m) AS kept_temperature
FROM (SELECT city, time, batch_date, received_at FROM (SELECT DISTINCT * FROM accepted)
      GROUP BY ALL HAVING count(*) > 1) r
LEFT JOIN firsts f USING (city, time)
GROUP BY r.city, r.time
""")

CITY_NAME_COLLISIONS_SQL = _with("""
, names AS (SELECT city, CAST(count(DISTINCT country) AS INTEGER) AS countries, count(*) AS rows,
                   regexp_replace(lower(city), '^\\s+|\\s+$', '', 'g') AS fold
            FROM accepted GROUP BY city),
v AS (SELECT fold, CAST(count(*) AS INTEGER) AS variants FROM names GROUP BY fold)
SELECT city, countries, variants, rows FROM names JOIN v USING (fold)
WHERE countries >= 2 OR variants >= 2
""")

INSERT_NEW_HOURS_SQL = _with("""
, b AS (SELECT max(batch_date) AS b FROM observations),
tgt AS (SELECT DISTINCT city, time FROM accepted WHERE batch_date < (SELECT b FROM b)),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY received_at, seq) AS rn
    FROM accepted WHERE batch_date = (SELECT b FROM b)) WHERE rn = 1)
SELECT seq, batch_date, received_at, city, country, latitude, longitude, elevation, time,
       temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl, cloud_cover
FROM batch WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.city = batch.city AND tgt.time = batch.time)
""")

FEED_DELIVERY_LAG_SQL = """
SELECT batch_date, count(*) AS rows, count(DISTINCT (city, time)) FILTER (WHERE city IS NOT NULL AND time IS NOT NULL) AS hours,
       max(time) AS newest_hour, CAST(batch_date - CAST(max(time) AS DATE) AS INTEGER) AS lag_days,
       count(*) FILTER (WHERE batch_date - CAST(time AS DATE) > 7) AS late_rows
FROM observations GROUP BY batch_date
"""
