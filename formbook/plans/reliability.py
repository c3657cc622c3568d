"""Reliability of season stats: year-over-year correlation and empirical Bayes shrinkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from formbook.archive import value_at_season_offset, select_primary_records, with_scores
from formbook.basketball import CATEGORY_NAMES, PLACEHOLDER_NAME, Z_COLUMNS
from formbook.operators.joins import attach
from formbook.sources.tables import read_archive

_SHOTS = ["fg", "fg3", "ft"]


def category_stability(
    spark: SparkSession, data_dir: str, bin_width: int = 20
) -> DataFrame:
    """Compute each category's year-over-year z-score correlation, binned by games played.

    ``min_games`` is the lower bound of the bin containing the shorter of the two seasons. A low
    correlation means the score is a poor indicator of player skill.
    """
    columns = ["gp", *Z_COLUMNS]
    stack_args = ", ".join(
        f"'{name}', z_{name}, after.z_{name}" for name in CATEGORY_NAMES
    )
    pearson = "try_divide(covar_pop(z, next_z), stddev_pop(z) * stddev_pop(next_z))"
    correlation = f"if(min(z) < max(z) AND min(next_z) < max(next_z), {pearson}, NULL)"
    named_records = with_scores(read_archive(spark, data_dir)).filter(
        col("name") != PLACEHOLDER_NAME
    )
    return (
        select_primary_records(named_records, columns)
        .withColumn("after", value_at_season_offset(f"struct({', '.join(columns)})", 1))
        .filter("gp > 0 AND after.gp > 0")
        .selectExpr(
            f"int(least(gp, after.gp) div {bin_width} * {bin_width}) AS min_games",
            f"stack({len(CATEGORY_NAMES)}, {stack_args}) AS (category, z, next_z)",
        )
        .dropna()
        .groupBy("category", "min_games")
        .agg(count("*").alias("pairs"), expr(correlation).alias("correlation"))
    )


def steadied_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each shooting rate towards the season rate, more strongly for fewer attempts.

    This is an empirical Bayes estimate. True-skill variance is the observed variance of a season's
    rates minus the sampling variance (Kleinman, 1973). Rows with no attempts or a rate outside
    [0, 1] have no estimate and are excluded.
    """
    stack_args = ", ".join(f"'{shot}', {shot}a * gp, {shot}_pct" for shot in _SHOTS)
    shots = (
        read_archive(spark, data_dir)
        .filter("gp > 0")
        .selectExpr(
            "record_id",
            "season",
            f"stack({len(_SHOTS)}, {stack_args}) AS (shot, attempts, rate)",
        )
        .filter("attempts > 0 AND rate BETWEEN 0 AND 1")
    )
    excess_sum_sq = (
        "squares - total * season_rate * season_rate - (shooters - 1) * luck"
    )
    priors = (
        shots.groupBy("season", "shot")
        .agg(
            count("*").alias("shooters"),
            F.sum("attempts").alias("total"),
            expr("sum(attempts * attempts) / sum(attempts) AS typical"),
            expr("sum(attempts * rate) / sum(attempts) AS season_rate"),
            expr("sum(attempts * rate * rate) AS squares"),
        )
        .withColumn("luck", expr("season_rate * (1 - season_rate)"))
        .withColumn("evidence", expr("total - typical - (shooters - 1)"))
        .withColumn(
            "skill",
            expr(f"if(evidence >= 1, greatest({excess_sum_sq}, 0) / evidence, 0)"),
        )
        .select("season", "shot", "season_rate", "luck", "skill")
    )
    reliability = (
        "try_divide(attempts * skill, attempts * skill + greatest(luck - skill, 0))"
    )
    return attach(shots, priors, ["season", "shot"]).selectExpr(
        *shots.columns,
        "season_rate",
        f"season_rate + coalesce({reliability}, 0) * (rate - season_rate) AS steadied_rate",
    )
