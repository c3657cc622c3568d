"""DuckDB reference implementations, used in tests, of the queries that can be expressed in SQL."""

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

LINE_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
),
keyed AS (
    SELECT *, regexp_replace({_LOWER("line")}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS k
    FROM lines
),
common AS (
    SELECT k, true AS dropped FROM keyed WHERE k != ''
    GROUP BY k HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (k)
GROUP BY doc_id
"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER("text")}, '[^{_WHITESPACE_CHARS}]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
