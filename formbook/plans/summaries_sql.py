"""DuckDB SQL equivalents of the exact reports in :mod:`formbook.plans.summaries`."""

from itertools import combinations

from formbook.archive_sql import PRIMARY_POSITION, SCORED
from formbook.basketball import CATEGORY_NAMES

VALUE_CUBE_SQL = f"""
WITH cells AS (
    SELECT *, (floor(season / 10) * 10)::INTEGER::VARCHAR AS d, {PRIMARY_POSITION} AS p,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 30 THEN '30_plus'
                WHEN age >= 25 THEN '25_to_29' ELSE 'under_25' END AS a
    FROM {SCORED})
SELECT coalesce(d, 'all') AS decade, coalesce(p, 'all') AS main_pos, coalesce(a, 'all') AS age_band,
       count(*) AS row_count, count(DISTINCT name) AS players,
       avg(z_total) AS z_avg, max(z_total) AS z_max, avg(coalesce(pts, 0)) AS pts_avg
FROM cells GROUP BY CUBE (d, p, a) HAVING count(*) > 0
"""

VALUE_HISTOGRAM_SQL = f"""
WITH binned AS (
    SELECT record_id, age, greatest(-10, least(20, floor(z_total)))::INTEGER AS bin
    FROM {SCORED} WHERE age IS NOT NULL),
grid AS (SELECT age, unnest(range(-10, 21))::INTEGER AS bin FROM (SELECT DISTINCT age FROM binned)),
counts AS (
    SELECT age, bin, count(record_id) AS row_count
    FROM grid LEFT JOIN binned USING (age, bin) GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY age) AS share,
       sum(row_count) OVER (PARTITION BY age ORDER BY bin)
           / sum(row_count) OVER (PARTITION BY age) AS cumulative_share
FROM counts
"""

CATEGORY_CORRELATIONS_SQL = f"WITH scores AS MATERIALIZED {SCORED} " + " UNION ALL ".join(
    f"SELECT season, '{a}' AS category_a, '{b}' AS category_b, count(*) AS row_count, "
    f"corr(z_{a}, z_{b}) AS correlation FROM scores GROUP BY season"
    for a, b in combinations(CATEGORY_NAMES, 2)
)
