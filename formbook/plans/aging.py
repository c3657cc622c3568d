"""Reports on how player value changes with age."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from formbook.archive import (
    build_career_rows,
    value_at_season_offset,
    select_primary_records,
    get_latest_season,
    with_scores,
    with_z_total,
    with_recent_form,
)
from formbook.basketball import CATEGORY_NAMES, Z_COLUMNS
from formbook.operators.careers import aggregate_curves
from formbook.operators.effects import fit_fixed_effects
from formbook.operators.joins import attach
from formbook.runtime import pin
from formbook.sources.tables import read_archive

CURVE_QUANTITIES = {
    "value_z": "z_total",
    "value_n": "n_total",
    "delta_z": "delta_z",
    "delta_n": "delta_n",
}


def aging_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate values and deltas by age and by experience; debuts are excluded from deltas."""
    careers = build_career_rows(with_scores(read_archive(spark, data_dir)))
    return aggregate_curves(careers, ["age", "experience"], CURVE_QUANTITIES)


def category_aging_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an aging curve per category from each player's season-over-season changes.

    A change is weighted by the harmonic mean of games played in the two seasons, so it has little
    weight if either season was short.
    """
    columns = ["age", "gp", *Z_COLUMNS]
    return (
        select_primary_records(with_scores(read_archive(spark, data_dir)), columns)
        .withColumn(
            "before", value_at_season_offset(f"struct({', '.join(columns)})", -1)
        )
        .filter("age = before.age + 1 AND gp > 0 AND before.gp > 0")
        .selectExpr(
            "age",
            "2 / (1 / gp + 1 / before.gp) AS weight",
            *[f"z_{name} - before.z_{name} AS {name}" for name in CATEGORY_NAMES],
        )
        .unpivot(["age", "weight"], CATEGORY_NAMES, "category", "change")
        .filter("change IS NOT NULL")
        .groupBy("category", "age")
        .agg(
            count("*").alias("pairs"),
            expr("sum(change * weight) / sum(weight) AS mean_change"),
        )
        .withColumn(
            "cumulative_change",
            F.sum("mean_change").over(Window.partitionBy("category").orderBy("age")),
        )
    )


def peak_ages(spark: SparkSession, data_dir: str, min_seasons: int = 3) -> DataFrame:
    """Compute the distribution of players' peak ages, with mean peak value and experience."""
    return (
        select_primary_records(
            with_z_total(read_archive(spark, data_dir)), ["age", "z_total"]
        )
        .filter("age IS NOT NULL")
        .groupBy("name")
        .agg(
            count("*").alias("seasons"),
            F.min("age").alias("first_age"),
            F.max("z_total").alias("peak_z"),
            expr("max_by(age, struct(z_total, -season)) AS age"),
        )
        .filter(col("seasons") >= min_seasons)
        .groupBy("age")
        .agg(
            count("*").alias("players"),
            expr("count(*) / sum(count(*)) OVER () AS share"),
            avg("peak_z").alias("peak_z_avg"),
            expr("avg(age - first_age) AS experience_avg"),
        )
    )


def age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an age curve with player fixed effects to adjust for survivorship bias at older ages."""
    primary = select_primary_records(
        with_z_total(read_archive(spark, data_dir)), ["age", "z_total"]
    )
    effects = fit_fixed_effects(
        primary.filter("age IS NOT NULL"), "name", "age", "z_total"
    )
    return effects.withColumnRenamed("mean", "z_avg")


def next_season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project active players' next-season value: recent form plus the mean change at their age."""
    records = read_archive(spark, data_dir)
    primary = with_recent_form(
        select_primary_records(with_z_total(records), ["age", "z_total"])
    )
    primary = pin(
        primary.withColumn(
            "change", value_at_season_offset("z_total", 1) - col("z_total")
        )
    )
    age_changes = (
        primary.filter("age IS NOT NULL")
        .groupBy("age")
        .agg(avg("change").alias("age_change"))
    )
    active = primary.filter(col("season") == get_latest_season(records)).select(
        "name", "age", "recent_z"
    )
    return (
        attach(active, age_changes, ["age"])
        .fillna(0.0, ["age_change"])
        .withColumn("projected_z", expr("recent_z + age_change"))
    )


def age_curve_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for mean value by age, clustered by player.

    The intervals approximate the percentiles of a bootstrap that resamples whole careers. They use
    a normal approximation with the cluster-robust standard error, and are clipped to the observed
    range at each age, since a resampled mean can't fall outside it.
    """
    player_stats = pin(
        with_z_total(read_archive(spark, data_dir))
        .filter("age IS NOT NULL")
        .groupBy("age", "name")
        .agg(
            count("*").alias("n"),
            F.sum("z_total").alias("total"),
            F.min("z_total").alias("lowest"),
            F.max("z_total").alias("highest"),
        )
    )
    age_stats = player_stats.groupBy("age").agg(
        F.sum("n").alias("row_count"),
        count("*").alias("players"),
        expr("sum(total) / sum(n) AS z_avg"),
    )
    critical_value = NormalDist().inv_cdf((1 + level) / 2)
    margin = f"{critical_value}D * sqrt(sum(pow(total - n * z_avg, 2))) / row_count"
    bounds = [
        expr(
            f"greatest(min(lowest), least(max(highest), z_avg {sign} {margin})) AS {name}"
        )
        for name, sign in (("z_low", "-"), ("z_high", "+"))
    ]
    return (
        attach(player_stats, age_stats, ["age"], "inner")
        .groupBy(age_stats.columns)
        .agg(*bounds)
    )
