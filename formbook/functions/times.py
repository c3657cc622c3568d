"""Date and time expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / 1e6")
