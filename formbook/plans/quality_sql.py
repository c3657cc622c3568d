"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.quality`."""

from formbook.archive_sql import expand_template
from formbook.basketball import MEASURES

_LONG = expand_template(
    "SELECT season, '#' AS measure, # AS x FROM player_seasons", MEASURES, " UNION ALL "
)

FIELD_COVERAGE_SQL = f"""
SELECT season, measure, count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (x = 0) AS zero_count, min(x) AS lowest, max(x) AS highest,
       CASE count(DISTINCT x) WHEN 0 THEN 'untracked' WHEN 1 THEN 'constant'
            ELSE 'varied' END AS status
FROM ({_LONG}) GROUP BY season, measure
"""

SEASON_DRIFT_SQL = f"""
WITH pairs AS (
    SELECT season, lag(season) OVER (ORDER BY season) AS previous_season, count(*) AS row_count,
           lag(count(*)) OVER (ORDER BY season) AS previous_count
    FROM player_seasons GROUP BY season QUALIFY previous_season IS NOT NULL),
gaps AS (
    SELECT pairs.*, measure,
           count(*) FILTER (long.season = pairs.season) OVER up_to / row_count
           - count(*) FILTER (long.season < pairs.season) OVER up_to / previous_count AS gap
    FROM pairs JOIN ({_LONG}) long ON long.season BETWEEN previous_season AND pairs.season
    WINDOW up_to AS (PARTITION BY pairs.season, measure ORDER BY coalesce(x, 0)))
SELECT season, measure, previous_season, row_count, previous_count, max(abs(gap)) AS distance,
       1.95 * sqrt(1 / row_count + 1 / previous_count) AS threshold, distance > threshold AS drifted
FROM gaps GROUP BY season, measure, previous_season, row_count, previous_count
"""

STAT_CONSISTENCY_CHECKS_SQL = """
SELECT * FROM (
    SELECT record_id, unnest([
        if(fg > fga OR fg3 > fg3a OR fg2 > fg2a OR ft > fta, 'made_over_attempts', NULL),
        if(least(fg_pct, fg3_pct, fg2_pct, ft_pct) < 0
           OR greatest(fg_pct, fg3_pct, fg2_pct, ft_pct) > 1, 'rate_range', NULL),
        if(gs > gp, 'starts_over_games', NULL),
        if(abs(orb + drb - trb) > 0.15, 'rebound_sum', NULL),
        if(abs(2 * fg + coalesce(fg3, 0) + ft - pts) > 0.25, 'point_sum', NULL),
        if(p.team <> 'TOT' AND t.team IS NULL, 'unknown_team', NULL),
        if(season < first_season OR season > last_season, 'team_inactive', NULL)]) AS rule, season
    FROM player_seasons p LEFT JOIN teams t ON p.team = t.team)
WHERE rule IS NOT NULL
"""

TRADED_TOTALS_CHECK_SQL = """
WITH counting AS (
    SELECT name, season, team = 'TOT' AS is_total, coalesce(gp, 0) AS gp, coalesce(pts, 0) AS pts
    FROM player_seasons WHERE team IS NOT NULL AND name <> 'Unknown Player'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name, season, team))
SELECT name, season, count(*) FILTER (NOT is_total) AS team_rows,
       (sum(gp) FILTER (NOT is_total))::BIGINT AS gp_sum,
       sum(pts * gp) FILTER (NOT is_total) / nullif(gp_sum, 0) AS pts_rebuilt,
       max(gp) FILTER (is_total) AS total_gp, max(pts) FILTER (is_total) AS total_pts,
       CASE WHEN total_gp IS NULL THEN 'no_total'
            WHEN total_gp <> gp_sum THEN 'games_differ' ELSE 'games_match' END AS status
FROM counting GROUP BY name, season HAVING count(*) >= 2
"""
