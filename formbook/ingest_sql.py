"""DuckDB reference SQL for field-by-field cleaning and parsing, used by tests."""

from formbook.ingest import STAGED_LAYOUT, TYPED_FIELDS

FILE_YEAR = "try_cast(regexp_extract(file_name, '^season_([0-9]{4})', 1) AS INTEGER)"

IS_BLANK = r"regexp_full_match(line, '[\x00-\x20]*')"

IS_DATA = f"(NOT {IS_BLANK} AND NOT starts_with(line, 'Rk'))"

CLEAN_LINE_EXPR = """array_to_string(list_transform(
    string_split(replace(line, '*', ''), ','),
    lambda field, i: CASE WHEN field = '' AND i > 1 AND i < len(string_split(line, ','))
                          THEN '0' ELSE field END), ',')"""

CLEAN_LINES = f"""(
    SELECT file_name, {FILE_YEAR} AS year, {FILE_YEAR} || ',' || {CLEAN_LINE_EXPR} AS line
    FROM season_lines WHERE {IS_DATA} AND {FILE_YEAR} BETWEEN 1980 AND 2016)"""

DOWNLOADS = r"""(
    SELECT DISTINCT file_name, substr(file_name, 8, 4)::INTEGER AS year,
           split_part(file_name, '_', 3) AS source,
           regexp_extract(file_name, 'v([0-9]+)\.csv$', 1)::INTEGER AS number
    FROM season_lines
    WHERE regexp_full_match(file_name, 'season_[0-9]{4}_[a-z0-9]+_v[0-9]{1,9}\.csv'))"""

TYPED_COLUMNS = ", ".join(TYPED_FIELDS)

_CAST_TEMPLATES = {
    "string": "#",
    "int": "CASE WHEN regexp_full_match(#, '[+-]?[0-9]+') THEN try_cast(# AS INTEGER) END",
    "double": r"""nullif(nullif(try_cast(regexp_extract(
        #, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1)
        AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)""",
}


def build_parse_sql(relation: str, *passthrough_cols: str) -> str:
    """Build a subquery with ``passthrough_cols``, the typed fields, ``reason`` and ``field_no``."""
    passthrough_sql = "".join(f"{column}, " for column in passthrough_cols)
    numbered_fields = list(enumerate(STAGED_LAYOUT.items(), start=1))
    casts = ", ".join(
        f"{_CAST_TEMPLATES[dtype].replace('#', f'fields[{field_no}]')} AS {name}"
        for field_no, (name, dtype) in numbered_fields
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN {field_no}"
        for field_no, (name, _) in numbered_fields
    )
    return f"""(
        SELECT {passthrough_sql}{TYPED_COLUMNS},
               CASE WHEN is_short THEN NULL {null_checks} END AS field_no,
               CASE WHEN is_short THEN 'too_few_fields'
                    WHEN field_no IS NOT NULL THEN 'bad_number' END AS reason
        FROM (SELECT {passthrough_sql}{casts}, len(fields) < {len(numbered_fields)} AS is_short
              FROM (SELECT {passthrough_sql}string_split(replace(line, '"', ''), ',') AS fields
                    FROM {relation})))"""
