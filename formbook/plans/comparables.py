"""Nearest-neighbour search for similar player-seasons across all nine categories."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from formbook.archive import with_scores
from formbook.basketball import N_COLUMNS, Z_COLUMNS
from formbook.functions.vectors import euclidean, vector
from formbook.operators.joins import Lookup, attach
from formbook.operators.neighbours import approximate_neighbours
from formbook.operators.ordering import top_k
from formbook.operators.scoring import TOLERANCE
from formbook.runtime import pin
from formbook.sources.tables import read_archive

# Width of the n_total bands used as the join key between records and leaders.
_BAND = 0.1


def leader_comparables(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Find each season leader's exact nearest neighbours among all other players' records.

    The k-th smallest distance within the leader's own season bounds the search radius. Any record
    within that radius has an ``n_total`` close to the leader's, so a band join on ``n_total`` finds
    every candidate while pruning most other records.
    """
    dimensions = len(N_COLUMNS)
    profiles = with_scores(read_archive(spark, data_dir)).withColumn(
        "profile", vector(N_COLUMNS)
    )
    records = pin(
        profiles.select("season", "record_id", "name", "z_total", "n_total", "profile")
    )
    top_records = top_k(records, ["season"], ["-z_total", "record_id"], 1)
    leaders = Lookup(
        top_records.selectExpr(
            "season", "struct(record_id, name, n_total, profile) AS leader"
        ),
        ["season"],
    )

    def with_distance(pairs: DataFrame) -> DataFrame:
        distance = euclidean("profile", "leader.profile", dimensions)
        return pairs.filter("name != leader.name").withColumn("distance", distance)

    same_season_distances = with_distance(leaders.attach(records)).select(
        "season", "distance"
    )
    radii = top_k(same_season_distances, ["season"], ["distance"], size).filter(
        col("place") == size
    )
    max_total_diff = f"{math.sqrt(dimensions)} * radius + {TOLERANCE}"
    first_band, last_band = (
        f"floor((leader.n_total {op} ({max_total_diff})) / {_BAND})" for op in "-+"
    )
    search_bands = (
        leaders.table.join(radii, "season", "left")
        .selectExpr(
            "season", "leader", f"coalesce(distance, 2 * sqrt({dimensions})) AS radius"
        )
        .withColumn("band", expr(f"explode(sequence({first_band}, {last_band}))"))
    )
    banded_records = records.withColumnRenamed("season", "match_season").withColumn(
        "band", expr(f"floor(n_total / {_BAND})")
    )
    candidates = (
        with_distance(attach(banded_records, search_bands, ["band"], "inner"))
        .filter("distance <= radius")
        .selectExpr(
            "season",
            "leader.record_id AS leader_id",
            "record_id AS match_id",
            "name AS match_name",
            "match_season",
            "distance",
        )
    )
    nearest = top_k(candidates, ["season"], ["distance", "match_id"], size)
    return nearest.select("season", "place", *candidates.columns[1:])


def approx_similar_seasons(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Find each record's approximate nearest neighbours across all seasons by z-score distance."""
    vectors = with_scores(read_archive(spark, data_dir)).select(
        "record_id", "name", vector(Z_COLUMNS)
    )
    matches = approximate_neighbours(
        vectors.toDF("id", "owner", "vector"), len(Z_COLUMNS), size
    )
    return matches.withColumnRenamed("id", "record_id")
