"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.teams`."""

from formbook.archive_sql import PRIMARY_RECORDS, SCORED

TEAM_SEASON_STRENGTH_SQL = f"""
WITH counting AS (
    SELECT *, CASE WHEN mp > 0 AND gp > 0 THEN mp * gp ELSE 0 END AS minutes
    FROM {SCORED} WHERE team IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name, season, team))
SELECT team, season, league, count(*) AS players, sum(minutes) AS total_minutes,
       sum(z_total * minutes) / nullif(total_minutes, 0) AS strength,
       list_sum(list(minutes ORDER BY minutes DESC)[:5]) / nullif(total_minutes, 0) top_five_share,
       first(name ORDER BY z_total DESC, record_id) AS best_player
FROM counting LEFT JOIN teams USING (team) GROUP BY team, season, league
"""

_SWEEPS = ", ".join(
    f"""names_{sweep} AS MATERIALIZED (
            SELECT name, count(*) AS row_count, sum(z_total - effect) / (count(*) + 5) AS effect
            FROM listed JOIN teams_{sweep - 1} USING (team) GROUP BY name),
        teams_{sweep} AS MATERIALIZED (
            SELECT team, count(*) AS row_count, sum(z_total - effect) / (count(*) + 5) AS effect
            FROM listed JOIN names_{sweep} USING (name) GROUP BY team)"""
    for sweep in range(1, 11)
)

TEAM_ADJUSTED_RATINGS_SQL = f"""
WITH listed AS MATERIALIZED (SELECT name, team, z_total FROM {SCORED} WHERE team IS NOT NULL),
teams_0 AS (SELECT DISTINCT team, 0 AS effect FROM listed), {_SWEEPS}
SELECT 'player' AS kind, name AS label, row_count, effect FROM names_10
UNION ALL SELECT 'team', * FROM teams_10
"""

FRANCHISE_HISTORY_SQL = """
WITH RECURSIVE links AS (
    SELECT unnest([team, former_team]) AS one, unnest([former_team, team]) AS other
    FROM teams WHERE former_team IN (SELECT team FROM teams)),
reach(team, code) AS (
    SELECT team, team FROM teams UNION SELECT team, other FROM reach JOIN links ON code = one),
named AS (
    SELECT reach.team, first(code ORDER BY first_season NULLS LAST, code) AS franchise,
           count(*) AS codes
    FROM reach JOIN teams ON code = teams.team GROUP BY reach.team),
totals AS (
    SELECT franchise, count(name) AS player_rows, count(DISTINCT name) AS players
    FROM named LEFT JOIN player_seasons USING (team) GROUP BY franchise)
SELECT team, franchise, codes, player_rows, players FROM named JOIN totals USING (franchise)
"""

_TEAMMATES = """(
    WITH spots AS (SELECT DISTINCT name, season, team FROM player_seasons
                   WHERE team <> 'TOT' AND name <> 'Unknown Player')
    SELECT DISTINCT a.name AS name_a, b.name AS name_b, season
    FROM spots a JOIN spots b USING (season, team) WHERE a.name <> b.name)"""

TEAMMATE_PAIRS_SQL = f"""
WITH main AS MATERIALIZED {PRIMARY_RECORDS}
SELECT name_a, name_b, count(*) AS seasons, min(t.season) AS first_season,
       max(t.season) AS last_season, sum(a.z_total + b.z_total) AS joint_z
FROM {_TEAMMATES} t
JOIN main a ON a.name = name_a AND a.season = t.season
JOIN main b ON b.name = name_b AND b.season = t.season
WHERE name_a < name_b GROUP BY name_a, name_b HAVING count(*) >= 3
"""

TEAMMATE_DISTANCE_SQL = f"""
WITH RECURSIVE known AS (SELECT * FROM player_seasons WHERE name <> 'Unknown Player'),
mates AS MATERIALIZED {_TEAMMATES},
reached(name, links, nearest_star) USING KEY (name) AS (
    SELECT DISTINCT name, 0, name FROM known WHERE pts >= 25 AND gp >= 20
    UNION ALL
    SELECT name_b, min(links) + 1, min(nearest_star) FROM reached JOIN mates ON name = name_a
    WHERE name_b NOT IN (SELECT name FROM recurring.reached) GROUP BY name_b)
SELECT * FROM (SELECT DISTINCT name FROM known) LEFT JOIN reached USING (name)
"""
