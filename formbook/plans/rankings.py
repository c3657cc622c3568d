"""Player rankings: leaderboards, percentiles and value over replacement."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lead,
    struct,
)

from formbook.archive import with_scores, with_z_total
from formbook.basketball import CATEGORY_NAMES, COUNTING_CATEGORIES, Z_COLUMNS
from formbook.functions.players import primary_position
from formbook.functions.vectors import dot, vector
from formbook.operators.joins import attach
from formbook.operators.ordering import (
    get_last_rows,
    top_k,
    order_statistics,
    with_ranks,
)
from formbook.operators.scoring import TOLERANCE
from formbook.operators.skyline import skyline
from formbook.runtime import checkpoint_and_count
from formbook.sources.tables import read_archive, read_table

# Target number of weight profiles evaluated in one pass over the archive.
_PROFILES_PER_BATCH = 256

# Fraction of the archive sampled to get a lower bound on each top-k threshold.
_THRESHOLD_SAMPLE_FRACTION = 0.05


def season_leaders(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The most valuable records of every season, each with its strongest category."""
    output_cols = ["record_id", "name", "team", "z_total", "n_total"]
    when_clauses = " ".join(
        f"WHEN best - z_{c} < {TOLERANCE} THEN '{c}'" for c in CATEGORY_NAMES
    )
    scored = (
        with_scores(read_archive(spark, data_dir))
        .withColumn("best", greatest(*Z_COLUMNS))
        .selectExpr("season", *output_cols, f"CASE {when_clauses} END AS best_category")
    )
    leaders = top_k(scored, ["season"], ["-z_total", "record_id"], size)
    return leaders.select("season", "place", *output_cols, "best_category")


def category_leaders(
    spark: SparkSession, data_dir: str, max_rank: int = 3, min_games: int = 20
) -> DataFrame:
    """Return each season's counting-category leaders; ties share a rank and are all kept.

    Ranks are computed on distinct values and joined back, so a tie may be of any size.
    """
    entries = _category_entries(read_archive(spark, data_dir), min_games)
    group_keys = ["season", "category"]
    frequencies = entries.groupBy(*group_keys, "per_game").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_keys).orderBy("place")
    )
    top_values = (
        top_k(frequencies, group_keys, ["-per_game"], max_rank)
        .withColumn("place", cumulative_count - col("count") + 1)
        .filter(col("place") <= max_rank)
        .selectExpr(*group_keys, "per_game", "int(place) AS place")
    )
    leaders = attach(entries, top_values, [*group_keys, "per_game"], "inner")
    return leaders.select(*group_keys, "record_id", "name", "per_game", "place")


def season_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact season ranks, all-time ranks and season percentiles by ``n_total``."""
    scored = with_scores(read_archive(spark, data_dir))
    scored = scored.select("record_id", "season", "n_total", "cohort_rows")
    return with_ranks(
        scored, ["-n_total"], season_rank=["season"], all_time_rank=[]
    ).selectExpr(
        "record_id",
        "season",
        "n_total",
        "season_rank",
        "all_time_rank",
        "100 * (cohort_rows - season_rank + 1) / cohort_rows AS percentile",
    )


def profile_rankings(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each season's top records for every user-defined profile of category weights."""
    weight_exprs = [
        f"sum(weight) FILTER (WHERE category = '{name}')" for name in CATEGORY_NAMES
    ]
    weight_rows = read_table(spark, data_dir, "score_profiles")
    profiles, num_profiles = checkpoint_and_count(
        weight_rows.groupBy("profile").agg(vector(weight_exprs).alias("weights"))
    )
    scored = with_scores(read_archive(spark, data_dir)).select(
        "season", "record_id", "name", vector(Z_COLUMNS).alias("scores")
    )
    num_batches = max(1, math.ceil(num_profiles / _PROFILES_PER_BATCH))
    batch_rankings = [
        _top_k_per_profile(
            profiles.filter(f"pmod(hash(profile), {num_batches}) = {index}"),
            scored,
            size,
        )
        for index in range(num_batches)
    ]
    return reduce(DataFrame.union, batch_rankings).select(
        "profile", "season", "place", "record_id", "name", "profile_value"
    )


def _top_k_per_profile(profiles: DataFrame, scored: DataFrame, size: int) -> DataFrame:
    """Return the exact top k per profile and season, without sorting the archive per profile.

    The k-th best value in a sample is a lower bound on the true k-th best value, so rows ranked
    below it can safely be filtered out before sorting.
    """
    exploded_profiles = inline(
        profiles.agg(collect_list(struct("profile", "weights"))).scalar()
    )
    weighted_score = dot("weights", "scores", len(Z_COLUMNS)).alias("profile_value")
    group_keys = ["profile", "season"]
    sort_keys = ["-profile_value", "record_id"]

    def score_by_profile(df: DataFrame) -> DataFrame:
        return df.select("*", exploded_profiles).select(
            *group_keys, "record_id", "name", weighted_score
        )

    thresholds = (
        top_k(
            score_by_profile(scored.sample(_THRESHOLD_SAMPLE_FRACTION, seed=0)),
            group_keys,
            sort_keys,
            size,
        )
        .filter(col("place") == size)
        .selectExpr(*group_keys, "profile_value AS floor", "record_id AS floor_id")
    )
    candidates = attach(score_by_profile(scored), thresholds, group_keys).filter(
        "floor IS NULL OR profile_value > floor OR profile_value = floor AND record_id <= floor_id"
    )
    return top_k(candidates, group_keys, sort_keys, size)


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's value above the exact lower quartile of its season and position."""
    scored = with_z_total(read_archive(spark, data_dir)).select(
        "record_id", "season", primary_position().alias("main_pos"), "z_total", "gp"
    )
    group_keys = ["season", "main_pos"]
    quartiles = order_statistics(
        scored, group_keys, "z_total", replacement_z="(n + 3) div 4"
    )
    return (
        attach(scored, quartiles, group_keys)
        .withColumn("value_over", expr("z_total - replacement_z"))
        .withColumn("season_value", expr("value_over * coalesce(gp, 0)"))
        .drop("gp")
    )


def unbeaten_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's skyline (Pareto frontier) over points, rebounds and assists."""
    measures = ["pts", "trb", "ast"]
    records = read_archive(spark, data_dir).select(
        "record_id", "name", "season", *measures
    )
    return skyline(records.fillna(0.0, measures), ["season"], measures)


def record_progression(
    spark: SparkSession, data_dir: str, min_games: int = 20
) -> DataFrame:
    """Return every season average that set an all-time record, and the season it was broken.

    Only a season's best can set a record, so the window runs over one row per category and season.
    """
    season_bests = get_last_rows(
        _category_entries(read_archive(spark, data_dir), min_games),
        ["category", "season"],
        ["per_game", "-record_id"],
    )
    window = Window.partitionBy("category").orderBy("season")
    previous_max = F.max("per_game").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        season_bests.withColumn("old_record", previous_max)
        .filter("old_record IS NULL OR per_game > old_record")
        .withColumn("broken_in", lead("season").over(window))
    )


def _category_entries(records: DataFrame, min_games: int) -> DataFrame:
    """Unpivot the positive, higher-is-better counting stats of rows with at least ``min_games``."""
    stat_cols = [
        category.column
        for category in COUNTING_CATEGORIES
        if not category.lower_is_better
    ]
    return (
        records.filter(col("gp") >= min_games)
        .unpivot(["season", "record_id", "name"], stat_cols, "category", "per_game")
        .filter("per_game > 0")
    )
