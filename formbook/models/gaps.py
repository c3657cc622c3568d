"""Imputation models for missing positions and untracked statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, greatest, inline, lit, struct, when

from formbook.basketball import POSITIONS
from formbook.functions.players import parse_position
from formbook.functions.vectors import vector
from formbook.models.fitting import fit_least_squares, fit_multiclass_classifier
from formbook.sources.tables import read_archive

LATE_TRACKED_MEASURES = ["stl", "blk", "tov"]

# Counting stats recorded in every era.
_ALWAYS_TRACKED_MEASURES = ["fga", "fta", "trb", "ast", "pf"]


def _per_minute(stat: str) -> str:
    """Return SQL for a per-minute rate, clipped to [0, 1] so that typos can't dominate a fit."""
    return f"if(mp > 0, least(greatest(try_divide({stat}, mp), 0), 1), 0)"


# Position is reflected in per-minute rates rather than in playing time.
_STYLE_FEATURES = [
    *[
        f"sqrt({_per_minute(stat)})"
        for stat in [*_ALWAYS_TRACKED_MEASURES, *LATE_TRACKED_MEASURES, "orb", "fg3a"]
    ],
    *[f"int({measure} IS NULL)" for measure in ("mp", "blk", "tov", "fg3a", "ft_pct")],
    "fg_pct",
    "ft_pct",
]

# A counting stat is minutes times a rate, and the rate depends on the player's style.
_VOLUME_FEATURES = [
    "mp",
    "mp * mp",
    *[f"mp * {_per_minute(stat)}" for stat in _ALWAYS_TRACKED_MEASURES],
    *[
        f"mp * pow({_per_minute(stat)}, {power})"
        for stat in ("trb", "ast")
        for power in (0.5, 2)
    ],
    f"mp * {_per_minute('trb')} * {_per_minute('ast')}",
    "mp * fg_pct",
    "mp * ft_pct",
    *[f"if(mp IS NULL, {stat}, 0)" for stat in _ALWAYS_TRACKED_MEASURES],
    *[f"if({stat} IS NULL, mp, 0)" for stat in ("fga", "trb", "ast")],
]


def position_model(
    spark: SparkSession, data_dir: str, learn_until: int = 2010
) -> DataFrame:
    """Train on listed positions up to ``learn_until`` and predict the position of all other rows.

    This imputes missing positions and reveals players whose style differs from their listed one.
    """
    records = read_archive(spark, data_dir).select(
        "record_id",
        "season",
        parse_position().alias("listed_pos"),
        lit(POSITIONS).alias("positions"),
        vector(_STYLE_FEATURES).alias("features"),
    )
    is_train = col("listed_pos").isNotNull() & (col("season") <= learn_until)
    class_index = fit_multiclass_classifier(
        records.filter(is_train), "array_position(positions, listed_pos) - 1"
    )
    prediction = get("positions", class_index).alias("predicted_pos")
    return records.filter(~is_train).select(
        "record_id", "season", "listed_pos", prediction
    )


def impute_untracked_stats(
    spark: SparkSession, data_dir: str, learn_after: int = 1985
) -> DataFrame:
    """Impute steals, blocks and turnovers for early seasons and wherever else they are missing.

    Features use only measures recorded in every era. ``recorded`` holds the actual value where an
    early season has one, so the estimates can be evaluated on held-out rows.
    """
    records = read_archive(spark, data_dir).withColumn(
        "features", vector(_VOLUME_FEATURES)
    )

    def impute(measure: str) -> Column:
        is_train = col(measure).isNotNull() & (col("season") > learn_after)
        prediction = greatest(
            fit_least_squares(records.filter(is_train), measure), lit(0.0)
        )
        fields = {
            "measure": lit(measure),
            "recorded": col(measure),
            "estimate": prediction,
        }
        return when(
            ~is_train, struct(*[value.alias(name) for name, value in fields.items()])
        )

    return (
        records.select(
            "record_id", "season", inline(array(*map(impute, LATE_TRACKED_MEASURES)))
        )
        .filter("measure IS NOT NULL")
        .select("record_id", "measure", "season", "recorded", "estimate")
    )
