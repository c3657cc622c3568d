"""Two-way additive effects models, such as a player effect plus a team or age effect."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from formbook.operators.graph import union_roots
from formbook.operators.joins import KeyedRows, Lookup
from formbook.runtime import pin

_RESIDUAL_TOLERANCE = 1e-14


def backfit_ridge_effects(
    df: DataFrame,
    factor_a: str,
    factor_b: str,
    target: str,
    shrinkage: float,
    n_iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit ridge estimates for two high-cardinality factors by backfitting.

    Each iteration updates ``factor_a`` and then ``factor_b``, setting each level's effect to
    (sum of partial residuals) / (row count + ``shrinkage``). Returns a DataFrame of level,
    ``row_count`` and ``effect`` for each factor. Iterations read only aggregates per level pair.
    """
    pair_totals_df = pin(
        df.groupBy(factor_a, factor_b).agg(
            count("*").alias("n"), F.sum(target).alias("total")
        )
    )

    def fit_factor(factor: str, partial_fit_df: DataFrame) -> Lookup:
        row_count = expr("sum(n) AS row_count")
        effect = expr(f"sum(total - n * effect) / (sum(n) + {shrinkage}) AS effect")
        return Lookup(partial_fit_df.groupBy(factor).agg(row_count, effect), [factor])

    partial_fit_df = pair_totals_df.withColumn("effect", lit(0.0))
    with (
        KeyedRows(pair_totals_df, [factor_a]).for_loop() as by_factor_a,
        KeyedRows(pair_totals_df, [factor_b]).for_loop() as by_factor_b,
    ):
        for _ in range(n_iterations):
            effects_a = fit_factor(factor_a, partial_fit_df)
            effects_b = fit_factor(factor_b, by_factor_a.join(effects_a, "inner"))
            partial_fit_df = by_factor_b.join(effects_b, "inner")
    return effects_a.table, effects_b.table


def fit_fixed_effects(df: DataFrame, entity: str, level: str, target: str) -> DataFrame:
    """Fit exact least-squares effects of a low-cardinality integer factor, controlling for entity.

    Returns ``level``, ``row_count``, ``mean`` and ``effect``. The most frequent level is the
    reference, with effect 0. Levels not connected to it through shared entities have a null effect.
    Entities must have few rows each.

    Demeaning within each entity absorbs the entity fixed effects (Frisch-Waugh-Lovell), so Spark
    can aggregate the normal equations for the levels alone, regardless of the number of entities.
    They have one entry per pair of levels that co-occur in an entity, and are solved on the driver.
    """
    observations = sort_array(collect_list(struct(F.col(level), F.col(target))))
    entities_df = pin(
        df.groupBy(entity)
        .agg(observations.alias("observations"), avg(target).alias("own_mean"))
        .drop(entity)
    )
    level_stats = (
        entities_df.selectExpr("inline(observations)", "own_mean")
        .groupBy(level)
        .agg(
            count("*").alias("row_count"),
            avg(target).alias("mean"),
            expr(f"sum({target} - own_mean) AS excess"),
        )
        .toArrow()
        .sort_by([("row_count", "descending"), (level, "ascending")])
    )
    edges = _cooccurrence_weights(entities_df, level).filter("one != other").toArrow()
    src, dst = (
        pc.index_in(edges[col], level_stats[level]).to_numpy()
        for col in ("one", "other")
    )
    effects = _solve_laplacian(
        src, dst, edges[2].to_numpy(), level_stats["excess"].to_numpy()
    )
    result = level_stats.drop_columns("excess").append_column("effect", effects)
    return df.sparkSession.createDataFrame(result)


def _cooccurrence_weights(entities_df: DataFrame, level: str) -> DataFrame:
    """For each level pair (i, j), sum (rows at i) * (rows at j) / (entity's rows) over entities.

    Entities with the same list of levels are grouped first, so each list is exploded only once.
    """
    return (
        entities_df.groupBy(F.col(f"observations.{level}").alias("levels"))
        .count()
        .selectExpr(
            "explode(levels) AS one", "levels", "count / size(levels) AS weight"
        )
        .selectExpr("one", "explode(levels) AS other", "weight")
        .groupBy("one", "other")
        .sum("weight")
    )


def _solve_laplacian(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray, rhs: np.ndarray
) -> pa.Array:
    """Solve the weighted graph Laplacian system for the effects using conjugate gradients.

    The effect of level 0 is fixed at 0. Levels that aren't connected to it have a null effect.
    """
    is_connected = union_roots(np.arange(len(rhs)), src, dst) == 0
    is_free = is_connected & (np.arange(len(rhs)) > 0)
    effects = np.zeros(len(rhs))
    residual = rhs * is_free
    direction, error = residual, residual @ residual
    tolerance = error * _RESIDUAL_TOLERANCE**2
    while error > tolerance:
        matvec = is_free * np.bincount(
            src, weights * (direction[src] - direction[dst]), len(rhs)
        )
        step = error / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        direction = residual + residual @ residual / error * direction
        error = residual @ residual
    return pa.array(effects, mask=~is_connected)
