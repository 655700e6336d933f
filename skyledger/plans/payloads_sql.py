"""Expected-result SQL (DuckDB dialect) for the fetch and payload queries, as test oracles.

DuckDB's own JSON functions parse the bodies, independently of Spark's.
"""

# A body counts as a success when the status is 200 and it is a JSON object.
ATTEMPTS_CTE = """
att AS (
  SELECT * REPLACE (CASE WHEN ok THEN body END AS body) FROM (
    SELECT r.*, l.name AS city, l.country,
           coalesce(r.status = 200 AND json_valid(r.body)
                    AND json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'OBJECT', false) AS ok
    FROM responses r LEFT JOIN locations l USING (location_id)))
"""

REQUEST_PLAN_SQL = """
SELECT r.run_id, l.location_id, l.name AS city, l.country, l.latitude, l.longitude,
       CAST(r.anchor_date - r.lag - 6 AS DATE) AS start_date, CAST(r.anchor_date - r.lag AS DATE) AS end_date,
       'temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m,pressure_msl,cloud_cover' AS hourly,
       r.timezone
FROM fetch_runs r, locations l
"""

FETCH_ATTEMPTS_SQL = "WITH " + ATTEMPTS_CTE.strip() + """
SELECT response_id, run_id, location_id, city, country, status, ok,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(body, '$.hourly.time'), 0) AS INTEGER) END AS hours,
       CASE WHEN ok THEN CAST(json_extract_string(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN ok THEN CAST(json_extract_string(body, '$.longitude') AS DOUBLE) END AS longitude,
       CAST(row_number() OVER (PARTITION BY run_id, location_id ORDER BY requested_at, response_id) AS INTEGER) AS attempt
FROM att
"""

FETCH_FAILURES_SQL = "WITH " + ATTEMPTS_CTE.strip() + """
, pairs AS (
  SELECT run_id, location_id, any_value(city) AS city, CAST(count(*) AS INTEGER) AS attempts, bool_or(ok) AS any_ok,
         arg_max_null(status, (requested_at, response_id)) AS last_status,
         arg_max_null(error, (requested_at, response_id)) AS last_error
  FROM att GROUP BY run_id, location_id)
SELECT run_id, location_id, city, attempts, last_status, last_error,
       CASE WHEN last_status IS NULL THEN 'timeout' WHEN last_status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM pairs WHERE NOT any_ok
"""

FETCH_SUMMARY_SQL = "WITH " + ATTEMPTS_CTE.strip() + """
, pairs AS (
  SELECT run_id, location_id, bool_or(ok) AS fetched,
         arg_max(CASE WHEN ok THEN coalesce(json_array_length(body, '$.hourly.time'), 0) END,
                 (requested_at, response_id)) FILTER (WHERE ok) AS hours
  FROM att GROUP BY run_id, location_id)
SELECT p.run_id, any_value(f.anchor_date) AS anchor_date, CAST(count(*) AS INTEGER) AS requested,
       CAST(count(*) FILTER (WHERE fetched) AS INTEGER) AS fetched,
       CAST(count(*) FILTER (WHERE NOT fetched) AS INTEGER) AS failed,
       CAST(coalesce(sum(hours) FILTER (WHERE fetched), 0) AS BIGINT) AS hours
FROM pairs p LEFT JOIN fetch_runs f USING (run_id) GROUP BY p.run_id
"""

# Validation order: invalid_json, missing_field, ragged_arrays, bad_time.
CHECKED_CTE = """
landed AS (
  SELECT response_id, location_id, CASE WHEN is_obj THEN body END AS body, is_obj FROM (
    SELECT response_id, location_id, body,
           coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj
    FROM responses WHERE status = 200 AND body IS NOT NULL)),
checked AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'invalid_json'
      WHEN json_type(body, '$.hourly') IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_type(body, '$.latitude'), 'NULL') = 'NULL'
        OR coalesce(json_type(body, '$.longitude'), 'NULL') = 'NULL'
        OR json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.wind_speed_10m') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
      WHEN coalesce(json_array_length(body, '$.hourly.temperature_2m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.relative_humidity_2m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.precipitation') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.wind_speed_10m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.pressure_msl') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.cloud_cover') <> json_array_length(body, '$.hourly.time'), false)
        THEN 'ragged_arrays'
      WHEN len(list_filter(CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]),
             lambda t: t IS NULL OR NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                  OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)) > 0 THEN 'bad_time'
    END AS reason
  FROM landed)
"""

QUARANTINE_PAYLOADS_SQL = "WITH " + CHECKED_CTE.strip() + """
SELECT response_id, location_id, reason FROM checked WHERE reason IS NOT NULL
"""

FLATTEN_PAYLOADS_SQL = "WITH " + CHECKED_CTE.strip() + """
, good AS (SELECT c.*, l.name AS city, l.country FROM checked c LEFT JOIN locations l USING (location_id)
           WHERE reason IS NULL),
pos AS (SELECT g.*, unnest(range(CAST(json_array_length(body, '$.hourly.time') AS BIGINT))) AS position FROM good g)
SELECT response_id, CAST(position AS INTEGER) AS position, city, country,
       CAST(json_extract_string(body, '$.latitude') AS DOUBLE) AS latitude, CAST(json_extract_string(body, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract_string(body, '$.elevation') AS DOUBLE) AS elevation,
       CAST(strptime(json_extract_string(body, '$.hourly.time[' || position || ']'), '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
       CAST(json_extract_string(body, '$.hourly.temperature_2m[' || position || ']') AS DOUBLE) AS temperature_2m,
       CAST(json_extract_string(body, '$.hourly.relative_humidity_2m[' || position || ']') AS DOUBLE) AS relative_humidity_2m,
       CAST(json_extract_string(body, '$.hourly.precipitation[' || position || ']') AS DOUBLE) AS precipitation,
       CAST(json_extract_string(body, '$.hourly.wind_speed_10m[' || position || ']') AS DOUBLE) AS wind_speed_10m,
       CAST(json_extract_string(body, '$.hourly.pressure_msl[' || position || ']') AS DOUBLE) AS pressure_msl,
       CAST(json_extract_string(body, '$.hourly.cloud_cover[' || position || ']') AS DOUBLE) AS cloud_cover
FROM pos
"""

# Landed files: successes stamped with the place, named
# <lower(city)>_<UTC fetch date>.json; the latest success per name wins.
LANDED_CTE = "WITH " + ATTEMPTS_CTE.strip() + """
, named AS (
  SELECT *, lower(city) || '_' || strftime(CAST(timezone('UTC', requested_at) AS DATE), '%Y-%m-%d') || '.json' AS file_name,
         CAST(timezone('UTC', requested_at) AS DATE) AS fetch_date
  FROM att WHERE ok AND city IS NOT NULL),
files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM named) WHERE rn = 1)
"""

EXTRACT_JOB_SQL = LANDED_CTE + """
SELECT file_name, fetch_date, city, country, response_id, run_id,
       CAST(coalesce(json_array_length(body, '$.hourly.time'), 0) AS INTEGER) AS hours
FROM files
"""

_TRANSFORM_ROWS = LANDED_CTE + """
, checked AS (
  SELECT *,
    CASE
      WHEN json_type(body, '$.hourly') IS DISTINCT FROM 'OBJECT'
        OR coalesce(json_type(body, '$.latitude'), 'NULL') = 'NULL'
        OR coalesce(json_type(body, '$.longitude'), 'NULL') = 'NULL'
        OR json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.wind_speed_10m') IS DISTINCT FROM 'ARRAY'
        OR json_type(body, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
      WHEN coalesce(json_array_length(body, '$.hourly.temperature_2m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.relative_humidity_2m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.precipitation') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.wind_speed_10m') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.pressure_msl') <> json_array_length(body, '$.hourly.time'), false)
        OR coalesce(json_array_length(body, '$.hourly.cloud_cover') <> json_array_length(body, '$.hourly.time'), false)
        THEN 'ragged_arrays'
      WHEN len(list_filter(CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]),
             lambda t: t IS NULL OR NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
                  OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)) > 0 THEN 'bad_time'
    END AS reason
  FROM files),
pos AS (SELECT c.*, unnest(range(CAST(json_array_length(body, '$.hourly.time') AS BIGINT))) AS position
        FROM checked c WHERE reason IS NULL),
flat AS (
  SELECT file_name, CAST(position AS INTEGER) AS position, requested_at, response_id, city, country,
       CAST(json_extract_string(body, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract_string(body, '$.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract_string(body, '$.elevation') AS DOUBLE) AS elevation,
       CAST(strptime(json_extract_string(body, '$.hourly.time[' || position || ']'), '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS time,
       CAST(json_extract_string(body, '$.hourly.temperature_2m[' || position || ']') AS DOUBLE) AS t,
       CAST(json_extract_string(body, '$.hourly.relative_humidity_2m[' || position || ']') AS DOUBLE) AS rh,
       CAST(json_extract_string(body, '$.hourly.precipitation[' || position || ']') AS DOUBLE) AS p,
       CAST(json_extract_string(body, '$.hourly.wind_speed_10m[' || position || ']') AS DOUBLE) AS w,
       CAST(json_extract_string(body, '$.hourly.pressure_msl[' || position || ']') AS DOUBLE) AS pr,
       CAST(json_extract_string(body, '$.hourly.cloud_cover[' || position || ']') AS DOUBLE) AS cc
  FROM pos),
rows AS (
  SELECT file_name, position, requested_at, response_id, city, country, latitude, longitude, elevation, time,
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
  FROM flat)
"""

TRANSFORM_JOB_SQL = _TRANSFORM_ROWS + "SELECT * EXCLUDE (requested_at, response_id) FROM rows"

PAYLOAD_HISTORY_LOAD_SQL = _TRANSFORM_ROWS + """
SELECT * EXCLUDE (requested_at, response_id, file_name, position, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, time ORDER BY requested_at, response_id, position) AS rn
  FROM rows
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL
    AND length(city) <= 100 AND length(country) <= 100) WHERE rn = 1
"""
