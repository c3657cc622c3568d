"""Models that predict a player's next-season value and whether they will play that season."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from formbook.archive import (
    value_at_season_offset,
    select_primary_records,
    get_latest_season,
    with_z_total,
)
from formbook.basketball import COUNTING_CATEGORIES, RATE_CATEGORIES
from formbook.functions.vectors import vector
from formbook.models.fitting import fit_least_squares, fit_binary_classifier
from formbook.runtime import pin
from formbook.sources.tables import read_archive

_VALUE_COMPONENTS = [rate.impact for rate in RATE_CATEGORIES] + [
    f"z_{category.name}" for category in COUNTING_CATEGORIES
]

# All features are available at the end of a season. Hinge terms make the age curve piecewise
# linear, and the games-played interaction accounts for short seasons being less reliable.
_FEATURES = [
    *_VALUE_COMPONENTS,
    "z_total / (1 + greatest(gp, 0) / 10)",
    "career_z",
    "coalesce(z_1, z_total)",
    "coalesce(z_2, z_1, z_total)",
    "int(z_1 IS NULL)",
    "gp",
    "mp",
    "int(mp IS NULL)",
    "experience",
    "age - 26",
    *[f"greatest(age - {knot}, 0)" for knot in (23, 27, 31)],
]


def next_season_model(
    spark: SparkSession, data_dir: str, learn_until: int = 2010
) -> DataFrame:
    """Train a next-season value model on seasons up to ``learn_until`` and predict later ones.

    The target is the change from the previous season, so the fallback prediction is "no change".
    """
    examples = _build_season_features(read_archive(spark, data_dir)).filter(
        "next_z IS NOT NULL"
    )
    is_train = col("season") + 1 <= learn_until
    predicted_change = fit_least_squares(examples.filter(is_train), "next_z - z_total")
    predictions = examples.filter(~is_train).withColumn("change", predicted_change)
    return predictions.selectExpr(
        "name",
        "season + 1 AS season",
        "z_total AS previous_z",
        "next_z AS actual_z",
        "z_total + change AS predicted_z",
    )


def career_exit_model(
    spark: SparkSession, data_dir: str, predict_from: int = 2010
) -> DataFrame:
    """Predict the probability that a player won't play in the next season.

    Trains on seasons before ``predict_from`` and scores the rest. The latest season is excluded
    because its labels are not known yet.
    """
    records = read_archive(spark, data_dir)
    examples = (
        _build_season_features(records)
        .filter(col("season") < get_latest_season(records))
        .withColumn("absent_next", col("next_z").isNull())
    )
    is_train = col("season") < predict_from
    exit_risk = fit_binary_classifier(examples.filter(is_train), "absent_next").alias(
        "exit_risk"
    )
    return examples.filter(~is_train).select("name", "season", "absent_next", exit_risk)


def _build_season_features(records: DataFrame) -> DataFrame:
    """Return primary records with point-in-time ``features`` and the target ``next_z``."""
    career_window = Window.partitionBy("name").orderBy("season")
    history = select_primary_records(
        with_z_total(records), ["age", "gp", "mp", "z_total", *_VALUE_COMPONENTS]
    ).withColumns(
        {
            "z_1": value_at_season_offset("z_total", -1),
            "z_2": value_at_season_offset("z_total", -2),
            "career_z": avg("z_total").over(career_window),
            "experience": col("season") - F.min("season").over(career_window),
            "next_z": value_at_season_offset("z_total", 1),
        }
    )
    features = vector(_FEATURES).alias("features")
    return pin(history.select("name", "season", "z_total", "next_z", features))
