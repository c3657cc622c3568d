"""Fit models with MLlib and return their predictions as native column expressions."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, exp, expr, lit, struct

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well-defined when features are collinear or constant.
_RIDGE = 1e-4
# Fits normally stop at their convergence tolerance. This cap ends any that don't, with a warning.
_MAX_ITERATIONS = 1000


def fit_least_squares(train_df: DataFrame, label: str) -> Column:
    """Fit a linear regression of ``label`` on the ``features`` array and return the prediction.

    Returns 0 if ``train_df`` is empty. The normal equation solver needs only one pass over it.
    """
    if train_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(
        _select_features_and_label(train_df, label)
    )
    return _linear_predictor(model.coefficients.toArray(), model.intercept)


def fit_binary_classifier(train_df: DataFrame, label: str) -> Column:
    """Return the probability that ``label`` is true given ``features``, or 0.5 for empty input."""
    if train_df.isEmpty():
        return lit(0.5)
    model = _fit_logistic_regression(
        "binomial", _select_features_and_label(train_df, label)
    )
    return 1 / (
        1 + exp(-_linear_predictor(model.coefficients.toArray(), model.intercept))
    )


def fit_multiclass_classifier(train_df: DataFrame, label: str) -> Column:
    """Return the most probable ``label`` (0, 1, ...) given ``features``, or 0 if no other occurs."""
    if train_df.filter(f"{label} > 0").isEmpty():
        return lit(0)
    model = _fit_logistic_regression(
        "multinomial", _select_features_and_label(train_df, label)
    )
    return _argmax(
        map(_linear_predictor, model.coefficientMatrix.toArray(), model.interceptVector)
    )


def fit_kmeans(train_df: DataFrame, n_clusters: int, seed: int) -> Column:
    """Return the index of the k-means centroid nearest to ``features``, or 0 for empty input."""
    if train_df.isEmpty():
        return lit(0)
    # The block solver fails if there are fewer distinct rows than clusters.
    kmeans = KMeans(
        k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.02, solver="row"
    )
    model = kmeans.fit(train_df.select(_features_to_vector()))
    _warn_if_not_converged("k-means", model.summary.numIter)
    # The nearest centroid c maximises c.x - c.c / 2.
    return _argmax(_linear_predictor(c, -c @ c / 2) for c in model.clusterCenters())


def _argmax(margins: Iterable[Column]) -> Column:
    indexed = [
        struct(m.alias("margin"), lit(i).alias("index")) for i, m in enumerate(margins)
    ]
    return array_max(array(*indexed))["index"]


def _fit_logistic_regression(
    family: str, train_df: DataFrame
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        family=family, regParam=_RIDGE, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(train_df)
    _warn_if_not_converged("Logistic regression", model.summary.totalIterations)
    return model


def _warn_if_not_converged(algorithm: str, iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        log.warning("%s did not converge within %d iterations", algorithm, iterations)


def _select_features_and_label(train_df: DataFrame, label: str) -> DataFrame:
    return train_df.select(_features_to_vector(), expr(f"double({label}) AS label"))


def _features_to_vector() -> Column:
    return array_to_vector(col("features")).alias("features")


def _linear_predictor(coefficients: Sequence[float], intercept: float) -> Column:
    terms = [
        f"double('{float(weight)}') * features[{i}]"
        for i, weight in enumerate(coefficients)
    ]
    return expr(" + ".join([f"double('{float(intercept)}')", *terms]))
