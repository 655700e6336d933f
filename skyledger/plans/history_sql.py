"""Expected-result SQL (DuckDB dialect) for the queries over the stored history, used as test oracles."""

from skyledger.plans.weather_sql import STORED_HOURS_CTE

# Subtotals of the daily summary at five levels.
CLIMATE_SUBTOTALS_SQL = "WITH " + STORED_HOURS_CTE.strip() + """
SELECT CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(country) = 0 AND grouping(y) = 0 THEN 'country_month'
            WHEN grouping(country) = 0 THEN 'country' WHEN grouping(y) = 0 THEN 'month' ELSE 'all' END AS level,
       city, country, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       count(DISTINCT place) AS places, count(*) AS days, avg(avg_temperature) AS avg_temperature,
       coalesce(sum(total_precipitation), 0.0) AS total_precipitation, max(max_wind_speed) AS max_wind_speed
FROM (SELECT *, year(date) AS y, month(date) AS m, (city, country) AS place FROM daily)
GROUP BY GROUPING SETS ((city, country), (country), (y, m), (country, y, m), ())
HAVING count(*) > 0
"""
