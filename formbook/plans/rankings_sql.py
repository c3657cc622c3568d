"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.rankings`."""

from formbook.archive_sql import PRIMARY_POSITION, SCORED, expand_template
from formbook.basketball import CATEGORY_NAMES

SEASON_LEADERS_SQL = f"""
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY z_total DESC, record_id)::INTEGER AS place,
       record_id, name, team, z_total, n_total,
       coalesce({expand_template("if(z_# > best - 1e-9, '#', NULL)", CATEGORY_NAMES)}) AS best_category
FROM (SELECT *, list_max([{expand_template("z_#", CATEGORY_NAMES)}]) AS best FROM {SCORED})
QUALIFY place <= 10
"""

_ENTRIES = expand_template(
    "SELECT season, '#' AS category, record_id, name, # AS per_game "
    "FROM player_seasons WHERE gp >= 20 AND # > 0",
    ["fg3", "trb", "ast", "stl", "blk", "pts"],
    " UNION ALL ",
)

CATEGORY_LEADERS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY season, category ORDER BY per_game DESC)::INTEGER AS place
FROM ({_ENTRIES}) QUALIFY place <= 3
"""

SEASON_PERCENTILES_SQL = f"""
SELECT record_id, season, n_total,
       rank() OVER (PARTITION BY season ORDER BY n_total DESC) AS season_rank,
       rank() OVER (ORDER BY n_total DESC) AS all_time_rank,
       100 * cume_dist() OVER (PARTITION BY season ORDER BY n_total) AS percentile
FROM {SCORED}
"""

PROFILE_RANKINGS_SQL = f"""
WITH weights AS (
    SELECT profile, {expand_template("max(weight) FILTER (category = '#') AS w_#", CATEGORY_NAMES)}
    FROM score_profiles GROUP BY profile),
entries AS (
    SELECT *, {expand_template("coalesce(w_# * z_#, 0)", CATEGORY_NAMES, " + ")} AS profile_value
    FROM weights, {SCORED})
SELECT profile, season, row_number() OVER best::INTEGER AS place, record_id, name, profile_value
FROM entries
WINDOW best AS (PARTITION BY profile, season ORDER BY profile_value DESC, record_id)
QUALIFY place <= 10
"""

VALUE_OVER_REPLACEMENT_SQL = f"""
WITH placed AS MATERIALIZED (SELECT *, {PRIMARY_POSITION} AS main_pos FROM {SCORED}),
quartiles AS (
    SELECT season, main_pos, list_sort(list(z_total))[ceil(count(*) / 4)::BIGINT] AS replacement_z
    FROM placed GROUP BY ALL)
SELECT record_id, season, main_pos, z_total, replacement_z, z_total - replacement_z AS value_over,
       value_over * coalesce(gp, 0) AS season_value
FROM placed JOIN quartiles USING (season, main_pos)
"""

UNBEATEN_STAT_LINES_SQL = f"""
WITH lines AS (
    SELECT record_id, name, season, {expand_template("coalesce(#, 0) AS #", ["pts", "trb", "ast"])}
    FROM player_seasons)
SELECT * FROM lines a WHERE NOT EXISTS (
    SELECT 1 FROM lines b
    WHERE b.season = a.season AND b.pts >= a.pts AND b.trb >= a.trb AND b.ast >= a.ast
      AND (b.pts > a.pts OR b.trb > a.trb OR b.ast > a.ast))
"""

RECORD_PROGRESSION_SQL = f"""
WITH bests AS MATERIALIZED (
    SELECT category, season, record_id, name, per_game FROM ({_ENTRIES})
    QUALIFY row_number() OVER (PARTITION BY category, season ORDER BY per_game DESC, record_id) = 1)
SELECT * FROM (
    SELECT *,
           (SELECT max(per_game) FROM bests b
            WHERE b.category = a.category AND b.season < a.season) AS old_record,
           (SELECT min(season) FROM bests b
            WHERE b.category = a.category AND b.per_game > a.per_game) AS broken_in
    FROM bests a)
WHERE per_game > coalesce(old_record, 0)
"""
