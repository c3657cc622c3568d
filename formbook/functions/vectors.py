"""Column expressions for short, fixed-length numeric arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def vector(columns: Iterable[str]) -> Column:
    """Assemble the columns into an array, replacing nulls with 0."""
    return expr(f"array({', '.join(f'coalesce({column}, 0D)' for column in columns)})")


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product, unrolled so that Spark can use code generation."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def euclidean(left: str, right: str, size: int) -> Column:
    """Compute the Euclidean distance, unrolled so that Spark can use code generation."""
    squared_diffs = [f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(size)]
    return expr(f"sqrt({' + '.join(squared_diffs)})")
