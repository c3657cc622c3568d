"""Life-cycle analysis of panel data: experience, row-over-row deltas, and aggregate curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from formbook.operators.joins import CountedLookup
from formbook.operators.ordering import Scan, lag_scan, scan_in_order


def get_first_ages(df: DataFrame, entity: Sequence[str], age: str = "age") -> DataFrame:
    """Return each entity's minimum age as ``first_age``, along with its ``row_count``."""
    return df.groupBy(*entity).agg(
        F.min(age).alias("first_age"), count("*").alias("row_count")
    )


def with_experience(
    df: DataFrame, entity: Sequence[str], age: str = "age"
) -> DataFrame:
    """Add ``first_age`` and ``experience``, the years since that age, including gap years."""
    joined_df = CountedLookup(get_first_ages(df, entity, age), entity).attach(df)
    return joined_df.withColumn("experience", expr(f"{age} - first_age"))


def with_changes(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str],
    row_id: str,
    changes: Mapping[str, str],
    **scans: Scan,
) -> DataFrame:
    """Add per-entity deltas in one shuffle, ordering by ``order`` and then the unique ``row_id``.

    Adds ``previous_id``, any extra ``scans``, and for each ``name: column`` in ``changes`` the
    column's difference from the previous row. Deltas are null for an entity's first row.
    """
    lag = lag_scan(row_id, *changes.values())
    lagged_df = scan_in_order(df, entity, [*order, row_id], _before=lag, **scans)
    deltas = [
        f"{column} - _before.{column} AS {name}" for name, column in changes.items()
    ]
    return lagged_df.selectExpr("*", f"_before.{row_id} AS previous_id", *deltas).drop(
        "_before"
    )


def unpivot_axes(
    df: DataFrame, axes: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the ``axes`` columns into ``axis`` (the column name) and ``axis_value``."""
    return df.unpivot(list(id_cols), list(axes), "axis", "axis_value")


def aggregate_curves(
    df: DataFrame, axes: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, max and min of each measure by axis value.

    ``measures`` maps an output prefix to a column. Nulls are ignored, while NaNs propagate. All
    axes are aggregated in one pass with one small shuffle.
    """
    agg_exprs = [
        expr(f"{statistic}({column}) AS {prefix}_{statistic}")
        for prefix, column in measures.items()
        for statistic in ("count", "mean", "stddev", "max", "min")
    ]
    unpivoted_df = unpivot_axes(df, axes, list(measures.values()))
    return unpivoted_df.groupBy("axis", "axis_value").agg(*agg_exprs)
