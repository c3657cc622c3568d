"""Forecast each active player's remaining career from the trajectories of similar players.

Every past player-season is a forecast origin with an observed trajectory. A single regression over
all trajectories gives a smooth expected curve. A player's peers (origins of similar age and recent
form) then supply the probability of still playing and the distribution of residuals. Trajectories
are aggregated once per peer group, which avoids pairwise comparisons between players.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    percentile_approx,
    sort_array,
    struct,
)

from formbook.archive import (
    select_primary_records,
    get_latest_season,
    with_z_total,
    with_recent_form,
)
from formbook.basketball import PLACEHOLDER_NAME
from formbook.functions.vectors import vector
from formbook.models.fitting import fit_least_squares
from formbook.operators.joins import attach
from formbook.runtime import pin
from formbook.sources.tables import read_archive

# Prior strength: at each peer group level, the coarser levels' estimate counts as this many peers.
PRIOR_PEERS = 30

_PEER_ATTRIBUTES = {
    "age_group": "if(age IS NULL, NULL, least(greatest(age, 19), 36))",
    "form_band": "floor(least(greatest(recent_z, -6), 12) / 2)",
}

# The (age, form) grouping expressions of each peer group level, from coarsest to finest.
_PEER_GROUP_LEVELS = [
    ("NULL", "NULL"),
    ("age_group div 3", "NULL"),
    ("age_group", "NULL"),
    ("age_group div 3", "floor(form_band / 2)"),
    ("age_group", "form_band"),
]

_YEARS_PAST_PEAK = "(age_group - 26)"
_TRAJECTORY_FEATURES = [
    "z_total",
    "recent_z",
    "career_z",
    "1 / seasons_played",
    "seasons_ahead",
    "seasons_ahead * seasons_ahead",
    "seasons_ahead * recent_z",
    *[
        f"{_YEARS_PAST_PEAK} * {term}"
        for term in ("1", _YEARS_PAST_PEAK, "seasons_ahead", "recent_z")
    ],
]


def career_path_forecast(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.8,
    min_probability: float = 0.05,
) -> DataFrame:
    """Return a row per active player and future season with ``play_chance >= min_probability``.

    ``play_chance`` is the fraction of peers playing at that horizon, among those whose outcome is
    observable in the archive. The fewer ``peers`` the finest group has, the more it is shrunk
    towards coarser groups. Conditional on playing, the value lies between ``z_low`` and ``z_high``
    with probability ``coverage``. The next season is included regardless of its probability. Rows
    with the placeholder name are excluded from both training and forecasting.
    """
    origins = _build_forecast_origins(read_archive(spark, data_dir))
    features = vector(_TRAJECTORY_FEATURES)
    trajectories = origins.select("*", inline("path")).withColumn("features", features)
    prediction = fit_least_squares(trajectories, "later_z")
    group_stats = _peer_group_stats(
        origins, trajectories.withColumn("miss", col("later_z") - prediction), coverage
    )

    active_players = origins.filter("seasons_since = 0").drop("path")
    peer_forecasts = _explode_peer_groups(
        active_players.select(*_PEER_ATTRIBUTES).distinct()
    ).join(group_stats, "peer_group")
    forecasts = _blend_peer_forecasts(peer_forecasts).filter(
        (col("play_chance") >= min_probability) | (col("seasons_ahead") == 1)
    )
    return (
        attach(active_players, forecasts, list(_PEER_ATTRIBUTES), "inner")
        .withColumn("features", features)
        .withColumn("z_expected", prediction)
        .selectExpr(
            "name",
            "season + seasons_ahead AS season",
            "seasons_ahead",
            "age + seasons_ahead AS age",
            "peers",
            "play_chance",
            "z_expected + least(low_miss, 0) AS z_low",
            "z_expected",
            "z_expected + greatest(high_miss, 0) AS z_high",
        )
    )


def _build_forecast_origins(records: DataFrame) -> DataFrame:
    """Return primary records with point-in-time features and a ``path`` array of later seasons."""
    career_window = Window.partitionBy("name").orderBy("season")
    future_window = career_window.rowsBetween(1, Window.unboundedFollowing)
    step_expr = "struct(row.season - season AS seasons_ahead, row.z_total AS later_z)"
    named = with_z_total(records).filter(col("name") != PLACEHOLDER_NAME)
    origins = with_recent_form(
        select_primary_records(named, ["age", "z_total"])
    ).withColumns(
        {
            **{name: F.expr(expr) for name, expr in _PEER_ATTRIBUTES.items()},
            "career_z": avg("z_total").over(career_window),
            "seasons_played": count("*").over(career_window),
            "seasons_since": get_latest_season(records) - col("season"),
            "path": collect_list(struct("season", "z_total")).over(future_window),
        }
    )
    return pin(
        origins.withColumn("path", F.expr(f"transform(path, row -> {step_expr})"))
    )


def _peer_group_stats(
    origins: DataFrame, trajectories: DataFrame, coverage: float
) -> DataFrame:
    """Compute the probability of playing and the residual quantiles per peer group and horizon."""
    keys = ["peer_group", "seasons_ahead"]
    horizons_expr = "explode(sequence(1, seasons_since))"
    cohorts = (
        origins.filter("seasons_since > 0")
        .groupBy(*_PEER_ATTRIBUTES, "seasons_since")
        .count()
    )
    peer_counts = (
        _explode_peer_groups(cohorts.withColumn("seasons_ahead", F.expr(horizons_expr)))
        .groupBy(keys)
        .agg(F.sum("count").alias("peers"))
    )
    residual_quantiles = percentile_approx(
        "miss", [(1 - coverage) / 2, (1 + coverage) / 2], 1000
    ).alias("misses")
    playing_stats = (
        _explode_peer_groups(trajectories)
        .groupBy(keys)
        .agg(count("*").alias("playing"), residual_quantiles)
    )
    group_stats = peer_counts.join(playing_stats, keys, "left")
    return group_stats.withColumn("play_chance", F.expr("coalesce(playing, 0) / peers"))


def _blend_peer_forecasts(peer_forecasts: DataFrame) -> DataFrame:
    """Combine peer group levels by shrinking each towards the coarser ones, based on sample size."""

    def blend(value_field: str, count_field: str) -> str:
        weight = f"c.{count_field} / (c.{count_field} + {PRIOR_PEERS})"
        merge_expr = (
            f"(wider, c) -> wider + coalesce({weight} * (c.{value_field} - wider), 0)"
        )
        return f"aggregate(circles, circles[0].{value_field}, {merge_expr})"

    level_stats = struct(
        "peer_group.detail", "peers", "play_chance", "playing", "misses"
    )
    return (
        peer_forecasts.groupBy(*_PEER_ATTRIBUTES, "seasons_ahead")
        .agg(sort_array(collect_list(level_stats)).alias("circles"))
        .selectExpr(
            *_PEER_ATTRIBUTES,
            "seasons_ahead",
            "element_at(circles, -1).peers AS peers",
            f"{blend('play_chance', 'peers')} AS play_chance",
            f"{blend('misses[0]', 'playing')} AS low_miss",
            f"{blend('misses[1]', 'playing')} AS high_miss",
        )
    )


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into one row per peer group it belongs to."""
    groups = ", ".join(
        f"struct({level} AS detail, bigint({age}) AS age, bigint({form}) AS form)"
        for level, (age, form) in enumerate(_PEER_GROUP_LEVELS)
    )
    return df.withColumn("peer_group", F.expr(f"explode(array({groups}))"))
