"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.careers`."""

from formbook.archive_sql import (
    CAREERS,
    PRIMARY_RECORDS,
    LATEST_SEASON,
    expand_template,
)

MAIN_SEASON_ROWS_SQL = f"""
SELECT name, season, record_id, age, team, gp, pts, other_rows FROM {PRIMARY_RECORDS}
"""

CAREER_CHANGES_SQL = f"SELECT * FROM {CAREERS}"

CAREER_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY career_z DESC, name) AS place
FROM (SELECT name, count(*) AS seasons, list_sum(list_sort(list(z_total))) AS career_z,
             sum(n_total) AS career_n, max(z_total) AS peak_z
      FROM {PRIMARY_RECORDS} GROUP BY name)
"""

_WEIGHTED_MEAN = "coalesce(sum(# * gp), 0) / nullif(sum(gp), 0) AS #"
_SHOOTING_RATE = "coalesce(sum(# * gp), 0) / nullif(sum(#a * gp), 0) AS #_pct"

CAREER_AVERAGES_SQL = f"""
WITH lines AS (
    SELECT name, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
           coalesce(sum(gp), 0)::BIGINT AS games,
           {expand_template(_WEIGHTED_MEAN, ["mp", "pts", "trb", "ast"])}, {expand_template(_SHOOTING_RATE, ["fg", "ft"])}
    FROM {PRIMARY_RECORDS} GROUP BY name),
clubs AS (
    SELECT name, list(team ORDER BY joined, team) AS codes
    FROM (SELECT name, team, min(season) AS joined
          FROM player_seasons WHERE team <> 'TOT' GROUP BY ALL)
    GROUP BY name)
SELECT lines.*, coalesce(codes, []) AS team_codes FROM lines LEFT JOIN clubs USING (name)
"""

PRIME_SEASONS_SQL = f"""
WITH main AS MATERIALIZED {PRIMARY_RECORDS},
primes AS (
    SELECT a.name, a.season AS first_season, a.age AS first_age,
           (a.z_total + b.z_total + c.z_total) / 3 AS prime_z
    FROM main a
    JOIN main b ON b.name = a.name AND b.season = a.season + 1
    JOIN main c ON c.name = a.name AND c.season = a.season + 2
    QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY prime_z DESC, a.season) = 1)
SELECT *, (SELECT avg(z_total) FROM main
           WHERE main.name = primes.name
             AND season NOT BETWEEN first_season AND first_season + 2) AS rest_z
FROM primes
"""

CAREER_SPELLS_SQL = """
WITH gaps AS (
    SELECT *, season - lag(season) OVER (PARTITION BY name ORDER BY season) - 1 AS missed
    FROM (SELECT DISTINCT name, season FROM player_seasons)),
numbered AS (
    SELECT *, 1 + count(*) FILTER (missed > 0) OVER (PARTITION BY name ORDER BY season) AS spell
    FROM gaps)
SELECT name, spell::INTEGER AS spell_no, min(season) AS first_season, max(season) AS last_season,
       count(*)::INTEGER AS seasons, nullif(max(missed), 0) AS seasons_missed
FROM numbered GROUP BY name, spell
"""

CAREER_SURVIVAL_SQL = f"""
WITH careers AS (
    SELECT (floor(min(season) / 10) * 10)::INTEGER AS decade, max(season) - min(season) + 1 AS span,
           max(season) = {LATEST_SEASON} AS is_open
    FROM player_seasons GROUP BY name),
spans AS (
    SELECT decade, s.span, count(*) FILTER (c.span >= s.span) AS at_risk,
           count(*) FILTER (c.span = s.span AND NOT is_open) AS ended,
           count(*) FILTER (c.span = s.span AND is_open) AS still_open
    FROM (SELECT DISTINCT decade, span FROM careers) s JOIN careers c USING (decade) GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY decade ORDER BY span) AS survival
FROM spans
"""

MOST_IMPROVED_SQL = f"""
WITH main AS MATERIALIZED {PRIMARY_RECORDS},
changes AS (
    SELECT b.season, b.name, b.z_total, b.z_total - a.z_total AS delta_z,
           CASE WHEN delta_z >= 1e-9 THEN 'rise' WHEN delta_z <= -1e-9 THEN 'fall' END AS direction
    FROM main a JOIN main b ON b.name = a.name AND b.season = a.season + 1)
SELECT season, direction, row_number() OVER biggest::INTEGER AS place, name, z_total, delta_z
FROM changes WHERE direction IS NOT NULL
WINDOW biggest AS (PARTITION BY season, direction ORDER BY abs(delta_z) DESC, name)
QUALIFY place <= 5
"""

VALUE_TIER_MOVES_SQL = f"""
WITH tiers AS MATERIALIZED (
    SELECT name, season,
           (1 + 5 * (row_number() OVER (PARTITION BY season ORDER BY z_total DESC, record_id) - 1)
                // count(*) OVER (PARTITION BY season))::INTEGER AS tier
    FROM {PRIMARY_RECORDS})
SELECT a.tier AS from_tier, coalesce(b.tier, 0) AS to_tier, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS share
FROM tiers a LEFT JOIN tiers b ON b.name = a.name AND b.season = a.season + 1
WHERE a.season < {LATEST_SEASON} GROUP BY a.tier, b.tier
"""

DEBUT_CLASSES_SQL = f"""
WITH dated AS (
    SELECT *, min(season) OVER (PARTITION BY name) AS debut
    FROM {PRIMARY_RECORDS} WHERE name <> 'Unknown Player'),
starts AS (
    SELECT name, debut, list_sum(list_sort(list(z_total))) AS early_z,
           bool_or(season = debut + 4) AS has_lasted
    FROM dated WHERE season < debut + 5 GROUP BY ALL)
SELECT debut, count(*) AS players, count(*) FILTER (has_lasted) AS lasted,
       avg(early_z) AS early_z_avg, first(name ORDER BY early_z DESC, name) AS best_player,
       max(early_z) AS best_early_z, debut + 4 <= {LATEST_SEASON} AS complete
FROM starts GROUP BY debut
"""
