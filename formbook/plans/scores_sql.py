"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.scores`."""

from formbook.archive_sql import (
    LATEST_SEASON,
    SCORED,
    expand_template,
    build_season_stats_sql,
    build_scores_sql,
)
from formbook.basketball import (
    COUNTING_CATEGORIES,
    N_COLUMNS,
    SCORING_INPUTS,
    Z_COLUMNS,
)

_COUNTS = [category.name for category in COUNTING_CATEGORIES]
_PER_36 = ["pts", "trb", "ast"]

SCORE_SEASONS_SQL = f"""
SELECT record_id, name, season, {expand_template("#", Z_COLUMNS + N_COLUMNS)}, z_total, z_sum, n_total
FROM {SCORED}
"""

SEASON_MOMENTS_SQL = build_season_stats_sql("player_seasons")

_IMPACT_BOUNDS = """avg(x_#) AS #_impact_avg, stddev_samp(x_#) AS #_impact_sd,
                    min(x_#) AS #_impact_min, max(x_#) AS #_impact_max"""

SEASON_SCORE_BOUNDS_SQL = f"""
SELECT season, {expand_template(_IMPACT_BOUNDS, ["fg", "ft"])},
       {expand_template("min(z_#) AS z_#_min, max(z_#) AS z_#_max", _COUNTS)}
FROM {SCORED} GROUP BY season
"""

QUALIFIED_SCORES_SQL = f"""
WITH flagged AS (SELECT *, coalesce(gp >= 20 AND mp >= 10, false) AS qualified FROM player_seasons)
SELECT record_id, season, qualified, z_total, n_total FROM {build_scores_sql("flagged", pool="qualified")}
"""

LEAGUE_SCORES_SQL = f"""
WITH placed AS (SELECT p.*, league FROM player_seasons p LEFT JOIN teams USING (team))
SELECT record_id, season, league, cohort_rows, z_total, n_total
FROM {build_scores_sql("placed", cohort="season, league")}
"""

ROBUST_SCORES_SQL = f"""
WITH filled AS (
    SELECT record_id, season, {expand_template("coalesce(#, 0) AS #", _COUNTS)} FROM player_seasons),
centred AS (
    SELECT record_id, season, {expand_template("# - median(#) OVER (PARTITION BY season) AS #", _COUNTS)}
    FROM filled),
scaled AS (
    SELECT record_id, season,
           {expand_template("# / nullif(1.4826 * median(abs(#)) OVER (PARTITION BY season), 0) r_#", _COUNTS)}
    FROM (SELECT * REPLACE (-tov AS tov) FROM centred))
SELECT *, {expand_template("coalesce(r_#, 0)", _COUNTS, " + ")} AS r_total FROM scaled
"""

_POOL_PASSES = ", ".join(
    f"""pass_{iteration + 1} AS MATERIALIZED (
        SELECT record_id, season, {expand_template("#", SCORING_INPUTS)}, z_sum AS latest_sum,
               row_number() OVER (PARTITION BY season ORDER BY z_sum DESC, record_id)
                   <= ceil(count(*) OVER (PARTITION BY season) / 3) AS in_pool
        FROM {build_scores_sql(f"pass_{iteration}", pool="in_pool")})"""
    for iteration in range(5)
)

TOP_POOL_SCORES_SQL = f"""
WITH pass_0 AS (SELECT *, true AS in_pool FROM player_seasons), {_POOL_PASSES}
SELECT record_id, season, latest_sum AS z_sum, in_pool FROM pass_5
"""

ERA_ADJUSTED_STATS_SQL = f"""
WITH levels AS (
    SELECT season, {expand_template("sum(coalesce(#, 0) * gp) / sum(mp * gp) AS #", _PER_36)}
    FROM player_seasons WHERE mp > 0 AND gp > 0 GROUP BY season)
SELECT record_id, p.season,
       {expand_template("CASE WHEN mp > 0 THEN 36 * coalesce(p.#, 0) / mp END AS #_36", _PER_36)},
       {expand_template("#_36 * newest.# / nullif(own.#, 0) AS #_adjusted", _PER_36)}
FROM player_seasons p
LEFT JOIN levels own USING (season)
LEFT JOIN (SELECT * FROM levels WHERE season = {LATEST_SEASON}) newest ON true
"""
