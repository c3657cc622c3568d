"""Score player-seasons against their season baseline or against alternative baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from formbook.archive import (
    compute_season_stats,
    with_scores,
    compute_season_baseline,
    with_z_total,
)
from formbook.basketball import (
    CATEGORIES,
    COUNTING_CATEGORIES,
    N_COLUMNS,
    RATE_CATEGORIES,
    SCORING_INPUTS,
    Z_COLUMNS,
)
from formbook.operators.joins import Lookup, attach
from formbook.operators.ordering import order_statistics
from formbook.operators.scoring import Baseline
from formbook.runtime import pin, release_checkpoints
from formbook.sources.tables import read_archive, read_table

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SD = 1.4826


def score_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's nine z-scores, nine normalised scores and their totals."""
    return with_scores(read_archive(spark, data_dir)).selectExpr(
        "record_id",
        "name",
        "season",
        *Z_COLUMNS,
        *N_COLUMNS,
        "z_total",
        "z_sum",
        "n_total",
    )


def season_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations that form each season's scoring baseline."""
    return compute_season_stats(read_archive(spark, data_dir))


def season_score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's impact statistics and z-score bounds, used to normalise scores."""
    agg_functions = {"avg": "avg", "sd": "stddev_samp", "min": "min", "max": "max"}
    impact_exprs = [
        f"{function}({rate.impact}) AS {rate.impact}_{suffix}"
        for rate in RATE_CATEGORIES
        for suffix, function in agg_functions.items()
    ]
    bound_exprs = [
        f"{bound}(z_{c.name}) AS z_{c.name}_{bound}"
        for c in COUNTING_CATEGORIES
        for bound in ("min", "max")
    ]
    scored = with_z_total(read_archive(spark, data_dir))
    return scored.groupBy("season").agg(*map(expr, impact_exprs + bound_exprs))


def qualified_scores(
    spark: SparkSession, data_dir: str, min_games: int = 20, min_minutes: float = 10
) -> DataFrame:
    """Score all records against qualified players, so one-game outliers don't skew the baseline."""
    is_qualified = (col("gp") >= min_games) & (col("mp") >= min_minutes)
    records = read_archive(spark, data_dir).withColumn(
        "qualified", is_qualified.eqNullSafe(True)
    )
    scored = compute_season_baseline(records.filter(is_qualified)).with_scores(records)
    return scored.select("record_id", "season", "qualified", "z_total", "n_total")


def league_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records within their league and season; unknown-league rows form their own cohort."""
    records = read_archive(spark, data_dir).select(
        "record_id", "season", "team", *SCORING_INPUTS
    )
    leagues = read_table(spark, data_dir, "teams").select("team", "league")
    records = attach(records, leagues, ["team"], reread=True)
    scored = Baseline(records, ["season", "league"], CATEGORIES).with_scores(records)
    return scored.select(
        "record_id", "season", "league", "cohort_rows", "z_total", "n_total"
    )


def robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust z-scores for the counting categories, so data entry errors stand out.

    Each season's exact median and MAD both come from one frequency table, which for per-game
    averages is far smaller than the archive.
    """
    stat_cols = [category.column for category in COUNTING_CATEGORIES]
    records = (
        read_archive(spark, data_dir)
        .select("record_id", "season", *stat_cols)
        .fillna(0.0, stat_cols)
    )
    group_keys = ["season", "measure"]
    frequencies = pin(
        records.unpivot("season", stat_cols, "measure", "x")
        .groupBy(*group_keys, "x")
        .count()
    )

    def compute_medians(
        df: DataFrame, keys: list[str], value_expr: str, alias: str
    ) -> DataFrame:
        middle_values = order_statistics(
            df, keys, value_expr, "count", low="(n + 1) div 2", high="n div 2 + 1"
        )
        return middle_values.selectExpr(*keys, f"(low + high) / 2 AS {alias}")

    with_medians = attach(
        frequencies, compute_medians(frequencies, group_keys, "x", "centre"), group_keys
    )
    robust_stats = (
        compute_medians(
            with_medians, [*group_keys, "centre"], "abs(x - centre)", "spread"
        )
        .groupBy("season")
        .pivot("measure", stat_cols)
        .agg(F.max("centre").alias("centre"), F.max("spread").alias("spread"))
    )
    score_exprs = [
        f"try_divide({c.sign} * ({c.column} - {c.column}_centre), {MAD_TO_SD}D * {c.column}_spread)"
        f" AS r_{c.name}"
        for c in COUNTING_CATEGORIES
    ]
    total_expr = " + ".join(
        f"coalesce(r_{category.name}, 0D)" for category in COUNTING_CATEGORIES
    )
    scored = attach(records, robust_stats, ["season"]).selectExpr(
        "record_id", "season", *score_exprs
    )
    return scored.withColumn("r_total", expr(total_expr))


def top_pool_scores(
    spark: SparkSession, data_dir: str, num_iterations: int = 5
) -> DataFrame:
    """Compute ``z_sum`` against each season's top third, selected by iterative rescoring.

    Each iteration scores all rows against the pool and takes the top third as the next pool. That
    only requires finding the cutoff row, which sorts just one slice of a large season. The scores
    remain lazy expressions over the pool's statistics; only the current pool is materialised.
    """
    records = read_archive(spark, data_dir).select(
        "record_id", "season", *SCORING_INPUTS
    )
    sort_key = "struct(-z_sum AS deficit, record_id)"

    def score_against(pool: DataFrame) -> DataFrame:
        scores = (
            compute_season_baseline(pool)
            .with_scores(records)
            .selectExpr(*records.columns, "z_sum")
        )
        release_checkpoints(pool)
        cutoffs = order_statistics(
            scores, ["season"], sort_key, last_in_pool="(n + 2) div 3"
        )
        with_cutoffs = attach(scores, cutoffs, ["season"])
        return with_cutoffs.withColumn("in_pool", expr(f"{sort_key} <= last_in_pool"))

    scored = score_against(records)
    for _ in range(num_iterations - 1):
        scored = score_against(pin(scored.filter("in_pool").select(records.columns)))
    return scored.select("record_id", "season", "z_sum", "in_pool")


def era_adjusted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points, rebounds and assists per 36 minutes, raw and scaled to the latest season."""
    stat_cols = ["pts", "trb", "ast"]
    records = read_archive(spark, data_dir).select(
        "record_id", "season", "gp", "mp", *stat_cols
    )
    records = records.fillna(0, ["gp", "mp", *stat_cols])
    played_filter = "FILTER (WHERE mp > 0 AND gp > 0)"
    per_minute = [
        f"sum({x} * gp) {played_filter} / sum(mp * gp) {played_filter} AS {x}"
        for x in stat_cols
    ]
    rates_struct = expr(f"struct({', '.join(per_minute)}) AS level")
    season_rates = Lookup(records.groupBy("season").agg(rates_struct), ["season"])
    return (
        season_rates.attach(records)
        .withColumn(
            "newest", season_rates.table.agg(max_by("level", "season")).scalar()
        )
        .selectExpr(
            "*",
            *[
                f"if(mp > 0, try_divide(36 * {x}, mp), NULL) AS {x}_36"
                for x in stat_cols
            ],
        )
        .selectExpr(
            "record_id",
            "season",
            *[f"{x}_36" for x in stat_cols],
            *[
                f"try_divide({x}_36 * newest.{x}, level.{x}) AS {x}_adjusted"
                for x in stat_cols
            ],
        )
    )
