"""Column expressions for a player's position, age, season and playing time."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, upper, when

from formbook.basketball import POSITIONS


def parse_position(pos_col: str = "pos") -> Column:
    """Extract the first position from a value such as ``sg-pg``; null if not in ``POSITIONS``."""
    first_position = upper(substring_index(pos_col, "-", 1))
    return when(first_position.isin(POSITIONS), first_position)


def primary_position(pos_col: str = "pos") -> Column:
    """Return the first listed position, or ``other`` if it is missing or unrecognised."""
    return coalesce(parse_position(pos_col), lit("other"))


def age_band(age_col: str = "age") -> Column:
    """Bucket ages into under 25, 25 to 29, 30 and over, or unknown."""
    age = col(age_col)
    return (
        when(age < 25, "under_25")
        .when(age < 30, "25_to_29")
        .when(age >= 30, "30_plus")
        .otherwise("unknown")
    )


def decade(season_col: str = "season") -> Column:
    """Return the first year of the season's decade."""
    return expr(f"{season_col} - pmod({season_col}, 10)")


def minutes_played() -> Column:
    """Return a record's total season minutes; 0 unless games and minutes are both positive."""
    return expr("if(mp > 0 AND gp > 0, mp * gp, 0D)")
