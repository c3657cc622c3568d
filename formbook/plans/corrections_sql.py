"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.corrections`."""

from formbook.archive_sql import (
    CAREERS,
    LATEST_SEASON,
    SCORED,
    build_careers_sql,
    expand_template,
    build_scores_sql,
)
from formbook.basketball import BOX_SCORE, RECORD_FIELDS

_FIELDS = expand_template("#", RECORD_FIELDS)

_VERSIONS = f"""(
    SELECT DISTINCT * EXCLUDE (raw_stats), {expand_template("raw_stats.# AS #", BOX_SCORE)} FROM stat_updates
    UNION ALL BY NAME
    SELECT *, false AS is_delete FROM player_seasons)"""

_NEWEST_FIRST = "ORDER BY issued_at DESC NULLS LAST, update_id DESC"

FLATTEN_UPDATE_RECORDS_SQL = f"""
SELECT DISTINCT update_id, record_id, issued_at, name, season, coalesce(age, 0) AS age,
       {expand_template("coalesce(#, '0') AS #", ["pos", "team"])},
       {expand_template("coalesce(#, 0) AS #", ["gp", "gs", "mp"])},
       {expand_template("coalesce(raw_stats.#, 0) AS #", BOX_SCORE)}
FROM stat_updates WHERE NOT is_delete
"""

MERGE_STAT_UPDATES_SQL = f"""
SELECT record_id, {_FIELDS}, update_id FROM {_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY record_id {_NEWEST_FIRST}) = 1 AND NOT is_delete
"""

RESCORE_CHANGED_SEASONS_SQL = f"""
WITH merged AS ({MERGE_STAT_UPDATES_SQL}),
touched AS (
    SELECT season FROM merged WHERE update_id IS NOT NULL
    UNION SELECT season FROM player_seasons SEMI JOIN stat_updates USING (record_id))
SELECT record_id, name, season, z_total, n_total, season IN (FROM touched) AS rescored
FROM {build_scores_sql("merged")}
"""

APPEND_NEW_SEASON_SQL = f"""
WITH earlier AS (SELECT * FROM {SCORED} WHERE season < {LATEST_SEASON})
SELECT record_id, CASE WHEN was.season IS NULL THEN 'added' ELSE 'revised' END AS action,
       now.name, now.season, now.experience, now.previous_id, now.delta_z, now.delta_n
FROM {CAREERS} now LEFT JOIN {build_careers_sql("earlier")} was USING (record_id)
WHERE now.experience IS DISTINCT FROM was.experience
   OR now.previous_id IS DISTINCT FROM was.previous_id
"""

STAT_VERSION_HISTORY_SQL = f"""
WITH effective AS (
    SELECT * FROM {_VERSIONS}
    WINDOW w AS (PARTITION BY record_id ORDER BY issued_at NULLS FIRST, update_id)
    QUALIFY is_delete OR coalesce(lag(is_delete) OVER w, true)
         OR {expand_template("# IS DISTINCT FROM lag(#) OVER w", RECORD_FIELDS, " OR ")})
SELECT record_id, (count(*) FILTER (NOT is_delete) OVER w)::INTEGER AS version_no, update_id,
       issued_at AS valid_from, lead(issued_at) OVER w AS valid_to, name, season, team, gp, pts
FROM effective
WINDOW w AS (PARTITION BY record_id ORDER BY issued_at NULLS FIRST, update_id)
QUALIFY NOT is_delete
"""

MONTH_END_BASELINES_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month
    FROM {_VERSIONS}),
known AS (
    SELECT month_start, season, coalesce(pts, 0) AS pts
    FROM (SELECT DISTINCT month AS month_start FROM dated WHERE month IS NOT NULL)
    JOIN dated ON month IS NULL OR month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, record_id {_NEWEST_FIRST}) = 1
        AND NOT is_delete)
SELECT month_start, season, count(*) AS row_count, avg(pts) AS pts_avg, stddev_samp(pts) AS pts_sd
FROM known GROUP BY ALL
"""
