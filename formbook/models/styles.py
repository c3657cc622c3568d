"""Unsupervised models of playing style based on the nine category z-scores."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formbook.archive import with_scores
from formbook.basketball import CATEGORY_NAMES, Z_COLUMNS
from formbook.functions.vectors import euclidean, vector
from formbook.models.fitting import fit_kmeans
from formbook.operators.joins import attach
from formbook.runtime import pin
from formbook.sources.tables import read_archive

_COMPONENTS_SCHEMA = (
    "component int, category string, loading double, variance_share double"
)


def player_archetypes(
    spark: SparkSession, data_dir: str, archetypes: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster records into playing styles with k-means; ``distance`` is to the cluster centroid."""
    features = vector(Z_COLUMNS).alias("features")
    features_df = pin(
        with_scores(read_archive(spark, data_dir)).select(
            "record_id", "season", features
        )
    )
    clustered_df = features_df.withColumn(
        "archetype", fit_kmeans(features_df, archetypes, seed)
    )
    centroid = vector(f"avg(features[{i}])" for i in range(len(Z_COLUMNS))).alias(
        "centre"
    )
    distance = euclidean("features", "centre", len(Z_COLUMNS)).alias("distance")
    joined_df = attach(
        clustered_df, clustered_df.groupBy("archetype").agg(centroid), ["archetype"]
    )
    return joined_df.select("record_id", "season", "archetype", distance)


def style_components(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Return the loadings and explained variance ratio of the z-scores' top principal components.

    Spark aggregates the 9x9 scatter matrix, which is proportional to the covariance matrix because
    z-scores have mean 0. Each component is signed so that its largest-magnitude loading is positive.
    """
    products = [
        expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(Z_COLUMNS, 2)
    ]
    sums = with_scores(read_archive(spark, data_dir)).agg(*products).first()
    scatter = np.zeros((len(Z_COLUMNS), len(Z_COLUMNS)))
    scatter[np.triu_indices_from(scatter)] = [total or 0.0 for total in sums]

    rows = []
    if scatter.trace() > 0:
        eigvals, eigvecs = np.linalg.eigh(scatter, UPLO="U")
        for rank in range(1, components + 1):
            eigvec = eigvecs[:, -rank]
            variance_share = float(eigvals[-rank] / scatter.trace())
            loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            for category, loading in zip(
                CATEGORY_NAMES, loadings.tolist(), strict=True
            ):
                rows.append((rank, category, loading, variance_share))
    return spark.createDataFrame(rows, _COMPONENTS_SCHEMA)
