"""The skyline (Pareto frontier) of each group over three measures."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from formbook.operators.joins import attach
from formbook.operators.ordering import slice_groups
from formbook.runtime import pin

_WEIGHTS = (1, 6)


def skyline(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Return the non-dominated rows of each group.

    A row is dominated if another is at least as high in all three ``measures`` and higher in one.
    Measures must not be null. Equal rows are kept or dropped together, so only distinct points are
    compared. A few rows usually dominate nearly all others, and only the remaining
    :func:`skyline_candidates` are sent to Python. They are swept in sort order; a group that is
    still large is swept in slices, each of which receives only the 2D frontier of earlier slices.
    """
    x, y, z = measures
    df = pin(skyline_candidates(df, by, measures))
    points = pin(df.groupBy(*by, x, y).agg(F.max(z).alias(z)))
    sliced, any_split = slice_groups(
        points, by, [f"-{measure}" for measure in measures]
    )
    local_points = sliced.selectExpr(
        *points.columns, "true AS _on_outline", "_slice", "true AS _is_own"
    )
    sweep = _make_skyline_sweep(by, measures)

    def sweep_slices(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*by, "_slice").applyInPandas(
            sweep, local_points.schema
        )

    non_dominated = sweep_slices(local_points)
    if any_split:
        non_dominated = pin(non_dominated)
        last_slices = non_dominated.groupBy(*by).agg(F.max("_slice").alias("_last"))
        frontiers = (
            attach(non_dominated.where("_on_outline"), last_slices, by)
            .where("_slice < _last")
            .withColumn("_slice", expr("explode(sequence(_slice + 1, _last))"))
            .withColumn("_is_own", lit(False))
            .drop("_last")
        )
        non_dominated = sweep_slices(non_dominated.unionByName(frontiers)).where(
            "_is_own"
        )
    return attach(df, non_dominated.select(*by, *measures), [*by, *measures], "semi")


def skyline_candidates(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Prune rows dominated by a pivot: their group's top point under one of a few weighted sums."""
    point = f"struct({', '.join(measures)})"
    weighted_sums = [
        " + ".join(
            f"{weight}D * {x}" for weight, x in zip(weights, measures, strict=True)
        )
        for weights in product(_WEIGHTS, repeat=len(measures))
        if min(weights) == 1
    ]
    pivot_exprs = ", ".join(f"max_by({point}, {total})" for total in weighted_sums)
    pivots = df.groupBy(*by).agg(
        expr(f"array_distinct(array({pivot_exprs})) AS _champions")
    )
    dominates = " AND ".join(
        [f"best != {point}", *(f"best.{x} >= {x}" for x in measures)]
    )
    joined = attach(df, pivots, by)
    return joined.where(f"NOT exists(_champions, best -> {dominates})").drop(
        "_champions"
    )


def _make_skyline_sweep(
    by: Sequence[str], measures: Sequence[str]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the O(n log n) sweep of Kung, Luccio and Preparata (1975) for distinct points.

    Points are visited in descending order of the first measure, so only an earlier point can
    dominate a later one. The sweep maintains the 2D Pareto frontier of the other two measures.
    """
    by, (x, y, z) = list(by), measures

    def find_non_dominated(points: pd.DataFrame) -> pd.DataFrame:
        skyline_labels, frontier_labels = [], []
        for _, group in points.sort_values([x, y, z], ascending=False).groupby(
            by, dropna=False
        ):
            sorted_y, negated_z, labels = [], [], []
            for label, y_val, z_val in zip(
                group.index, group[y], group[z], strict=True
            ):
                idx = bisect_left(sorted_y, y_val)
                if idx < len(sorted_y) and -negated_z[idx] >= z_val:
                    continue
                dominated = slice(
                    bisect_left(negated_z, -z_val), bisect_right(sorted_y, y_val)
                )
                sorted_y[dominated], negated_z[dominated], labels[dominated] = (
                    [y_val],
                    [-z_val],
                    [label],
                )
                skyline_labels.append(label)
            frontier_labels += labels
        result = points.loc[skyline_labels]
        return result.assign(_on_outline=result.index.isin(frontier_labels))

    return find_non_dominated
