"""Brute-force DuckDB SQL equivalent of the exact search in :mod:`formbook.plans.comparables`."""

from formbook.archive_sql import SCORED, expand_template
from formbook.basketball import N_COLUMNS

LEADER_COMPARABLES_SQL = f"""
WITH profiles AS MATERIALIZED (
    SELECT record_id, name, season, z_total, [{expand_template("coalesce(#, 0)", N_COLUMNS)}] AS profile
    FROM {SCORED}),
leaders AS (
    SELECT * FROM profiles
    QUALIFY row_number() OVER (PARTITION BY season ORDER BY z_total DESC, record_id) = 1),
compared AS (
    SELECT l.season, l.record_id AS leader_id, m.record_id AS match_id, m.name AS match_name,
           m.season AS match_season, list_distance(l.profile, m.profile) AS distance
    FROM leaders l JOIN profiles m ON l.name <> m.name)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY distance, match_id)::INTEGER place,
       * EXCLUDE (season)
FROM compared QUALIFY place <= 10
"""
