"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.reliability`."""

from formbook.archive_sql import PRIMARY_RECORDS, expand_template
from formbook.basketball import CATEGORY_NAMES

CATEGORY_STABILITY_SQL = f"""
WITH main AS MATERIALIZED (SELECT * FROM {PRIMARY_RECORDS} WHERE name <> 'Unknown Player' AND gp > 0),
paired AS (
    SELECT least(a.gp, b.gp) // 20 * 20 AS min_games,
           unnest([{expand_template("'#'", CATEGORY_NAMES)}]) AS category,
           unnest([{expand_template("a.z_#", CATEGORY_NAMES)}]) AS earlier,
           unnest([{expand_template("b.z_#", CATEGORY_NAMES)}]) AS later
    FROM main a JOIN main b ON b.name = a.name AND b.season = a.season + 1)
SELECT category, min_games, count(*) AS pairs, nullif(corr(earlier, later), 'NaN') AS correlation
FROM paired WHERE earlier IS NOT NULL AND later IS NOT NULL GROUP BY ALL
"""

_SHOTS = expand_template(
    "SELECT record_id, season, '#' AS shot, #a * gp AS attempts, #_pct AS rate "
    "FROM player_seasons WHERE gp > 0 AND #a > 0 AND #_pct BETWEEN 0 AND 1",
    ["fg", "fg3", "ft"],
    " UNION ALL ",
)

STEADIED_SHOOTING_SQL = f"""
WITH centred AS (
    SELECT *, sum(attempts * rate) OVER w / sum(attempts) OVER w AS season_rate
    FROM ({_SHOTS}) WINDOW w AS (PARTITION BY season, shot)),
spreads AS (
    SELECT *, season_rate * (1 - season_rate) AS luck, count(*) OVER v - 1 AS freedom,
           sum(attempts * (rate - season_rate) ** 2) OVER v AS squares,
           sum(attempts) OVER v - sum(attempts ** 2) OVER v / sum(attempts) OVER v AS weight
    FROM centred WINDOW v AS (PARTITION BY season, shot)),
priors AS (
    SELECT *, CASE WHEN weight - freedom >= 1 AND squares > freedom * luck
                   THEN greatest(luck * (weight - freedom) / (squares - freedom * luck) - 1, 0)
              END AS prior_attempts
    FROM spreads)
SELECT record_id, season, shot, attempts, rate, season_rate,
       coalesce((attempts * rate + prior_attempts * season_rate) / (attempts + prior_attempts),
                season_rate) AS steadied_rate
FROM priors
"""
