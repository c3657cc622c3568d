"""Distribute the pairwise comparisons within a group of any size across tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from formbook.operators.joins import attach


def replicate_to_tile_pairs(
    df: DataFrame,
    group_col: str,
    id_col: str,
    weight: Column,
    settled: Column | None = None,
) -> DataFrame:
    """Hash-partition each group into tiles and replicate rows to every pair containing their tile.

    Adds ``tile``, ``low_tile`` and ``high_tile``. Any two rows of a group are co-located in the
    pair formed by their tiles. ``weight`` sums to about 1 per tile, so a small group is a single
    tile paired with itself. ``settled`` rows need not be compared with each other, which keeps
    replication linear for groups that consist mostly of them.
    """
    settled = lit(False) if settled is None else settled

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)))

    counts = df.groupBy(group_col).agg(
        count_tiles(~settled).alias("open"), count_tiles(settled).alias("done")
    )
    with_counts = attach(df, counts.filter("open != 1 OR done != 0"), [group_col])
    n_open = coalesce("open", lit(1))
    n_done = coalesce("done", lit(0))
    row_hash = xxhash64(group_col, id_col)
    tile = when(settled, n_open + pmod(row_hash, n_done)).otherwise(
        pmod(row_hash, n_open)
    )
    n_copies = when(settled, n_open).otherwise(n_open + n_done)
    return (
        with_counts.filter(n_open > 0)
        .select(
            "*", tile.alias("tile"), explode(sequence(lit(0), n_copies - 1)).alias("to")
        )
        .withColumns(
            {"low_tile": least("tile", "to"), "high_tile": greatest("tile", "to")}
        )
        .drop("open", "done", "to")
    )
