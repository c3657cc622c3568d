"""Conversions between flat columns and nested structs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def nest(
    rows: DataFrame, name: str, fields: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Replace the columns ``<prefix><field>`` with one struct ``name`` containing those fields."""
    field_exprs = ", ".join(f"{prefix}{field} AS {field}" for field in fields)
    nested = rows.selectExpr("*", f"struct({field_exprs}) AS {name}")
    return nested.drop(*[prefix + field for field in fields])


def flatten(rows: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Expand each struct in ``prefixes`` into ``<prefix><field>`` columns, keeping column order."""
    columns = []
    for column in rows.schema:
        if column.name in prefixes:
            prefix = prefixes[column.name]
            columns += [
                f"{column.name}.{f} AS {prefix}{f}" for f in column.dataType.names
            ]
        else:
            columns.append(f"`{column.name}`")
    return rows.selectExpr(*columns)
