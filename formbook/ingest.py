"""Parse the lines of raw export files into typed player-season rows.

All transformations are row-level, need no shuffle, and support batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from formbook.basketball import DEFAULT_YEARS, MEASURES
from formbook.functions.lines import (
    TOO_FEW_FIELDS,
    clean_line,
    find_first_invalid_field,
    is_data,
    split_fields,
    prepend_year,
)

EXPORT_PREFIX = "season_"

# Positional schema of a staged line: the year, followed by the 30 export fields.
STAGED_LAYOUT = {
    "year": "int",
    "rank": "string",
    "name": "string",
    "pos": "string",
    "age": "int",
    "team": "string",
    "gp": "int",
    "gs": "int",
    **dict.fromkeys(MEASURES, "double"),
}
TYPED_FIELDS = [name for name in STAGED_LAYOUT if name != "rank"]

# Storage schemas for an export's valid rows and rejected lines.
TYPED_SCHEMA = ", ".join(
    [*(f"{f} {STAGED_LAYOUT[f]}" for f in TYPED_FIELDS), "file_name string"]
)
QUARANTINE_SCHEMA = (
    "year int, file_name string, line string, reason string, field_no int"
)

# An export can be downloaded many times; only the latest by DOWNLOAD_ORDER is used.
EXPORT_KEY = ["year", "source"]
DOWNLOAD_ORDER = ["number", "file_name"]
_DOWNLOAD_NAME_PATTERN = (
    rf"\A{EXPORT_PREFIX}([0-9]{{4}})_([a-z0-9]+)_v([0-9]{{1,9}})\.csv\z"
)


def extract_export_year(prefix: str = EXPORT_PREFIX) -> Column:
    """Extract the four-digit year after ``prefix`` in ``file_name``, the only place it appears."""
    return regexp_extract("file_name", rf"\A\Q{prefix}\E([0-9]{{4}})", 1).try_cast(
        "int"
    )


def parse_download_names(files: DataFrame) -> DataFrame:
    """Keep versioned downloads and parse ``year``, ``source`` and ``number`` from ``file_name``."""
    year, source, version = (
        regexp_extract("file_name", _DOWNLOAD_NAME_PATTERN, i) for i in (1, 2, 3)
    )
    return files.filter(col("file_name").rlike(_DOWNLOAD_NAME_PATTERN)).withColumns(
        {
            "year": year.try_cast("int"),
            "source": source,
            "number": version.try_cast("int"),
        }
    )


def clean_exports(
    lines: DataFrame,
    years: Sequence[int] | None = DEFAULT_YEARS,
    prefix: str = EXPORT_PREFIX,
) -> DataFrame:
    """Convert raw ``file_name, line`` rows to staged lines and add ``year``.

    Filters to data lines from the exports for ``years`` (None for all), cleans them and prepends
    the year. Malformed and duplicate lines pass through.
    """
    year = col("year")
    return (
        lines.withColumn("year", extract_export_year(prefix))
        .filter(year.isNotNull() if years is None else year.isin(list(years)))
        .filter(is_data("line"))
        .withColumn("line", prepend_year(year, clean_line("line")))
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Validate each staged ``line`` and add ``reason`` and ``field_no``, both null if valid."""
    validated = lines.withColumn("_fault", _fault("line"))
    return validated.selectExpr(
        "*",
        f"CASE WHEN _fault = {TOO_FEW_FIELDS} THEN 'too_few_fields' "
        "WHEN _fault IS NOT NULL THEN 'bad_number' END AS reason",
        f"nullif(_fault, {TOO_FEW_FIELDS}) AS field_no",
    ).drop("_fault")


def is_valid_line(line: Column | str = "line") -> Column:
    """Check whether a staged line can be parsed."""
    return _fault(line).isNull()


def with_typed_fields(lines: DataFrame) -> DataFrame:
    """Add typed columns parsed from the staged ``line``. They are only reliable for valid lines."""
    casts = [
        f"try_cast(get(_fields, {index}) AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(STAGED_LAYOUT.items())
        if name in TYPED_FIELDS
    ]
    fields = split_fields("line", len(STAGED_LAYOUT) + 1)
    return (
        lines.drop("year")
        .withColumn("_fields", fields)
        .selectExpr("*", *casts)
        .drop("_fields")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the validation result and typed fields. ``line`` is set to null unless it is rejected."""
    parsed = with_typed_fields(with_rejection_reason(lines))
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def get_valid_rows(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the typed fields of each valid staged line, followed by ``passthrough_cols``."""
    return with_typed_fields(lines.filter(is_valid_line())).selectExpr(
        *TYPED_FIELDS, *passthrough_cols
    )


def get_rejected_rows(lines: DataFrame) -> DataFrame:
    """Return the invalid staged lines unchanged, with ``reason`` and ``field_no`` added."""
    return with_rejection_reason(lines.filter(~is_valid_line()))


def _fault(line: Column | str) -> Column:
    return find_first_invalid_field(line, list(STAGED_LAYOUT.values()))
