"""Column expressions for cleaning and validating the lines of a CSV export."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    nullifzero,
    regexp_replace,
    replace,
    size,
    split,
    when,
    zip_with,
)

HEADER_PREFIX = "Rk"

# Suffix that exports append to the names of Hall of Fame players.
MARKER = "*"

# Accepted number formats. A cast alone would also accept "NaN", "0x1p3", "7d" or " 23".
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"

# Fast path for common formats too short to overflow. A matching line needs no further validation.
_SIMPLE_FIELD_PATTERNS = {
    "string": r"[^,]*+",
    "int": r"[0-9]{1,9}+",
    "double": r"[0-9]{0,20}+\.?+[0-9]{0,20}+(?<=[0-9])",
}

TOO_FEW_FIELDS = 0


def is_blank(line: str) -> Column:
    """Check whether the line contains only spaces and control characters."""
    return ~col(line).rlike(r"[^\x00-\x20]")


def is_header(line: str) -> Column:
    """Check whether the line is a header, which exports repeat between data rows."""
    return col(line).startswith(HEADER_PREFIX)


def is_data(line: str) -> Column:
    """Check whether the line is a data row, including a malformed one."""
    return ~is_header(line) & ~is_blank(line)


def remove_markers(line: Column | str) -> Column:
    """Remove all Hall of Fame markers from the line."""
    return replace(line, lit(MARKER))


def fill_empty_fields(line: Column | str) -> Column:
    """Fill each empty field between two commas with 0."""
    return regexp_replace(line, ",(?=,)", ",0")


def clean_line(line: Column | str) -> Column:
    """Remove markers and fill empty interior fields with 0."""
    return fill_empty_fields(remove_markers(line))


def prepend_year(year: Column | str, line: Column | str) -> Column:
    """Prepend the year as the line's first field."""
    return concat_ws(",", year, line)


def remove_quotes(line: Column | str) -> Column:
    """Remove all double quotes from the line."""
    return replace(line, lit('"'))


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split the line into fields. Double quotes are removed first, so they don't escape commas."""
    return split(remove_quotes(line), ",", limit)


def find_first_invalid_field(line: Column | str, dtypes: Sequence[str]) -> Column:
    """Validate the line's leading fields against ``dtypes`` (string, int, double).

    Returns null if they are valid. Otherwise returns ``TOO_FEW_FIELDS`` or the 1-based position of
    the first field that isn't the required 32-bit integer or finite decimal. A single regex accepts
    nearly all lines, and only the rest are validated field by field.
    """
    fast_path_pattern = (
        rf"\A{','.join(_SIMPLE_FIELD_PATTERNS[kind] for kind in dtypes)}(?:,|\z)"
    )
    fields = F.slice(split_fields(line, len(dtypes) + 1), 1, len(dtypes))
    type_matches = zip_with(fields, split(lit(",".join(dtypes)), ","), _matches_type)
    return (
        when(remove_quotes(line).rlike(fast_path_pattern), None)
        .when(size(fields) < len(dtypes), TOO_FEW_FIELDS)
        .otherwise(nullifzero(array_position(type_matches, False)).cast("int"))
    )


def _matches_type(text: Column, kind: Column) -> Column:
    is_int = text.rlike(_INTEGER_PATTERN) & text.try_cast("int").isNotNull()
    is_double = text.rlike(_DECIMAL_PATTERN) & (
        F.abs(text.try_cast("double")) < float("inf")
    )
    return when(kind == "int", is_int).when(kind == "double", is_double).otherwise(True)
