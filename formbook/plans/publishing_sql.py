"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.publishing`."""

from formbook.archive_sql import CAREERS, SCORED, expand_template
from formbook.basketball import N_COLUMNS, RECORD_FIELDS, Z_COLUMNS

SQL_OVER_PLAYER_VIEW_SQL = f"""
SELECT record_id, name, season, age, age - experience AS first_age, experience, z_total, n_total
FROM {CAREERS}
"""

EXPORT_SCORES_CSV_SQL = f"""
SELECT record_id, coalesce(age, 0) - min(coalesce(age, 0)) OVER (PARTITION BY name) AS experience,
       {expand_template("#", [*RECORD_FIELDS, *Z_COLUMNS, "z_total", *N_COLUMNS, "n_total"])}
FROM {SCORED}
"""
