"""DuckDB SQL equivalents of the reports in :mod:`formbook.plans.exports`."""

from formbook.ingest_sql import (
    CLEAN_LINES,
    CLEAN_LINE_EXPR,
    DOWNLOADS,
    FILE_YEAR,
    IS_BLANK,
    IS_DATA,
    TYPED_COLUMNS,
    build_parse_sql,
)

PARSE_STAGED_ROWS_SQL = f"SELECT {TYPED_COLUMNS} FROM {build_parse_sql('staged_lines')} WHERE reason IS NULL"

REJECTED_LINES_SQL = f"""
SELECT file_path, line_no, line, reason, field_no
FROM {build_parse_sql("staged_lines", "file_path", "line_no", "line")} WHERE reason IS NOT NULL
"""

SEASON_TEXT_FOLDERS_SQL = f"""
SELECT year, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       sum(length(line))::BIGINT AS char_count, max(length(line))::INTEGER AS longest_line
FROM {CLEAN_LINES} GROUP BY year
"""

EXPORT_FILE_AUDIT_SQL = f"""
WITH staged AS (
    SELECT file_name, line AS raw, {IS_BLANK} AS is_blank, {IS_DATA} AS is_data,
           '2000,' || {CLEAN_LINE_EXPR} AS line
    FROM season_lines)
SELECT file_name, {FILE_YEAR} AS year,
       coalesce({FILE_YEAR} BETWEEN 1980 AND 2016, false) AS selected,
       count(*) AS line_count,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (starts_with(raw, 'Rk')) AS header_lines,
       count(*) FILTER (is_data AND reason IS NULL) AS accepted,
       count(*) FILTER (is_data AND reason IS NOT NULL) AS rejected,
       count(*) FILTER (is_data) - count(DISTINCT raw) FILTER (is_data) AS repeated_lines,
       count(*) FILTER (is_data AND contains(raw, '*')) AS marked_lines
FROM {build_parse_sql("staged", "file_name", "raw", "is_blank", "is_data")} GROUP BY file_name
"""

EXPORT_REVISION_DIFF_SQL = f"""
WITH steps AS (
    SELECT file_name,
           lag(file_name) OVER (PARTITION BY year, source ORDER BY number, file_name) previous_file
    FROM {DOWNLOADS} QUALIFY previous_file IS NOT NULL),
players AS (
    SELECT file_name AS file, fields[2] AS name, list_sort(list(DISTINCT fields[2:])) AS bodies
    FROM (SELECT file_name, string_split({CLEAN_LINE_EXPR}, ',') AS fields
          FROM season_lines WHERE {IS_DATA} AND contains(line, ','))
    GROUP BY ALL),
later AS (SELECT steps.*, name, bodies FROM steps JOIN players ON file = file_name),
earlier AS (SELECT steps.*, name, bodies FROM steps JOIN players ON file = previous_file)
SELECT file_name, name, previous_file,
       CASE WHEN earlier.bodies IS NULL THEN 'added'
            WHEN later.bodies IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM later FULL JOIN earlier USING (file_name, previous_file, name)
WHERE later.bodies IS DISTINCT FROM earlier.bodies
"""
