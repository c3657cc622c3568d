"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.mobility`."""

from formbook.archive_sql import PRIMARY_RECORDS
from formbook.plans.teams_sql import FRANCHISE_HISTORY_SQL

ROSTER_CONTINUITY_SQL = f"""
WITH spots AS MATERIALIZED (
    SELECT name, team, season, coalesce(franchise, team) AS club,
           max(CASE WHEN mp > 0 AND gp > 0 THEN mp * gp ELSE 0 END) AS minutes
    FROM player_seasons LEFT JOIN ({FRANCHISE_HISTORY_SQL}) USING (team)
    WHERE team <> 'TOT' AND name <> 'Unknown Player' GROUP BY ALL),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM spots b
                      WHERE b.name = a.name AND b.club = a.club AND b.season = a.season - 1) AS kept
    FROM spots a)
SELECT team, season, club AS franchise, count(*) AS players, count(*) FILTER (kept) AS kept_players,
       coalesce(sum(minutes) FILTER (kept), 0) / nullif(sum(minutes), 0) AS kept_minutes_share
FROM marked GROUP BY ALL
"""

LEAGUE_TRANSLATIONS_SQL = f"""
WITH main AS MATERIALIZED (
    SELECT name, season, age, league, z_total FROM {PRIMARY_RECORDS} JOIN teams USING (team)
    WHERE name <> 'Unknown Player' AND league IS NOT NULL),
changes AS (
    SELECT a.league AS from_league, b.league AS to_league, b.z_total - a.z_total AS change,
           change - avg(change) OVER (PARTITION BY a.age) AS net
    FROM main a JOIN main b ON b.name = a.name AND b.season = a.season + 1
    WHERE a.age IS NOT NULL),
moved AS MATERIALIZED (FROM changes WHERE from_league <> to_league),
eases AS (
    SELECT league, avg(if(league = to_league, net, -net)) AS ease
    FROM (SELECT DISTINCT league FROM main) JOIN moved ON league IN (from_league, to_league)
    GROUP BY league)
SELECT from_league, to_league, count(*) AS moves, avg(change) AS mean_change,
       avg(net) AS net_change, stddev_samp(net) / sqrt(count(*)) AS standard_error,
       any_value(a.ease) AS from_ease, any_value(b.ease) AS to_ease
FROM moved JOIN eases a ON a.league = from_league JOIN eases b ON b.league = to_league GROUP BY ALL
"""
