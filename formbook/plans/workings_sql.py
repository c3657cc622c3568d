"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.workings`."""

from formbook.archive_sql import CAREERS, SCORED, expand_template
from formbook.basketball import BOX_SCORE, CATEGORY_NAMES
from formbook.ingest_sql import CLEAN_LINE_EXPR, FILE_YEAR, IS_BLANK, IS_DATA

CLEANING_TRACE_SQL = f"""
SELECT file_name, line_no, {FILE_YEAR} AS year,
       CASE WHEN {IS_DATA} THEN 'data' WHEN {IS_BLANK} THEN 'blank' ELSE 'header' END AS kind,
       (len(string_split(line, '*')) - 1)::INTEGER AS markers_removed,
       len(list_filter(string_split(replace(line, '*', ''), ',')[2:-2], lambda field: field = ''))
           ::INTEGER AS fields_filled,
       len(string_split(line, ','))::INTEGER AS fields,
       CASE WHEN {IS_DATA} THEN {FILE_YEAR} || ',' || {CLEAN_LINE_EXPR} END AS staged_line
FROM season_lines
"""

_CATEGORY_LINES = """
SELECT record_id, season, '#' AS category, x_# AS input, avg(x_#) OVER w_# AS season_avg,
       stddev_samp(x_#) OVER w_# AS season_sd, min(x_#) OVER w_# AS season_min,
       max(x_#) OVER w_# AS season_max, z_# AS z, n_# AS n
FROM scores WINDOW w_# AS (PARTITION BY season)
"""

SCORE_BREAKDOWN_SQL = f"""
WITH scores AS MATERIALIZED {SCORED} {expand_template(_CATEGORY_LINES, CATEGORY_NAMES, "UNION ALL")}
"""

NESTED_SCORE_RECORDS_SQL = f"""
SELECT record_id, name, season, age, pos, team, gp, gs, mp, z_total, n_total,
       struct_pack({expand_template("# := #", BOX_SCORE)}) AS raw_stats,
       struct_pack({expand_template("# := z_#", CATEGORY_NAMES)}) AS z_scores,
       struct_pack({expand_template("# := n_#", CATEGORY_NAMES)}) AS n_scores
FROM {SCORED}
"""

CAREER_REGISTER_SQL = f"""
SELECT record_id, name, season, age, age - experience AS first_age, experience,
       row_number() OVER (ORDER BY name, experience, season, record_id) AS entry_no
FROM {CAREERS}
"""

CURVE_POINTS_SQL = f"""
SELECT record_id, z_total, n_total, delta_z, delta_n,
       unnest(['age', 'experience']) AS axis, unnest([age, experience]) AS axis_value
FROM {CAREERS}
"""
