"""DuckDB reference queries for the exact reports in :mod:`formbook.plans.aging`."""

from formbook.archive_sql import (
    CAREERS,
    PRIMARY_RECORDS,
    LATEST_SEASON,
    expand_template,
)
from formbook.basketball import CATEGORY_NAMES

_STATISTICS = expand_template(
    "count(#) AS #_count, avg(#) AS #_mean, stddev_samp(#) AS #_stddev, "
    "max(#) AS #_max, min(#) AS #_min",
    ["value_z", "value_n", "delta_z", "delta_n"],
)

AGING_CURVES_SQL = f"""
WITH careers AS MATERIALIZED (SELECT *, z_total AS value_z, n_total AS value_n FROM {CAREERS})
SELECT 'age' AS axis, age AS axis_value, {_STATISTICS} FROM careers GROUP BY age
UNION ALL
SELECT 'experience', experience, {_STATISTICS} FROM careers GROUP BY experience
"""

CATEGORY_AGING_CURVES_SQL = f"""
WITH main AS MATERIALIZED {PRIMARY_RECORDS},
changes AS (
    SELECT b.age, 2.0 * a.gp * b.gp / (a.gp + b.gp) AS weight,
           unnest([{expand_template("'#'", CATEGORY_NAMES)}]) AS category,
           unnest([{expand_template("b.z_# - a.z_#", CATEGORY_NAMES)}]) AS change
    FROM main a JOIN main b ON b.name = a.name AND b.season = a.season + 1 AND b.age = a.age + 1
    WHERE a.gp > 0 AND b.gp > 0)
SELECT *, sum(mean_change) OVER (PARTITION BY category ORDER BY age) AS cumulative_change
FROM (SELECT category, age, count(*) AS pairs, sum(change * weight) / sum(weight) AS mean_change
      FROM changes WHERE change IS NOT NULL GROUP BY ALL)
"""

PEAK_AGES_SQL = f"""
WITH peaks AS (
    SELECT age, z_total, age - min(age) OVER (PARTITION BY name) AS experience
    FROM {PRIMARY_RECORDS} WHERE age IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY name) >= 3
        AND row_number() OVER (PARTITION BY name ORDER BY z_total DESC, season) = 1)
SELECT age, count(*) AS players, count(*) / (SELECT count(*) FROM peaks) AS share,
       avg(z_total) AS peak_z_avg, avg(experience) AS experience_avg
FROM peaks GROUP BY age
"""

NEXT_SEASON_PROJECTION_SQL = f"""
WITH main AS MATERIALIZED (SELECT *, 5 - ({LATEST_SEASON} - season) AS weight FROM {PRIMARY_RECORDS}),
form AS (
    SELECT name, sum(weight * z_total) / sum(weight) AS recent_z
    FROM main WHERE weight >= 3 GROUP BY name),
usual AS (
    SELECT a.age, avg(b.z_total - a.z_total) AS change
    FROM main a JOIN main b ON b.name = a.name AND b.season = a.season + 1 GROUP BY a.age)
SELECT name, age, recent_z, coalesce(change, 0) AS age_change, recent_z + age_change AS projected_z
FROM main JOIN form USING (name) LEFT JOIN usual USING (age) WHERE weight = 5
"""
