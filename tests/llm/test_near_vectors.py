import numpy as np
import pytest
from pyspark.sql.functions import explode

from formbook.llm.near_vectors import PivotIndex, find_near_duplicate_vectors
from formbook.llm.tasks import map_batches
from tests.llm.corpus import sort_rows, brute_force_components, collect_sorted_tuples


def table(spark, rows):
    vectors = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return vectors.selectExpr("*", "0 AS first", "0 AS copies", "'x' AS n_links")


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """For each input vector, return a random unit vector with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


@pytest.mark.parametrize("dimensions", [2, 8, 16, 32, 64, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    seeds = rng.normal(size=(500, dimensions))
    above_threshold = make_vectors_at_cosine(seeds[:400], 0.9001, rng)
    below_threshold = make_vectors_at_cosine(seeds[400:], 0.8999, rng)
    vectors = np.vstack([seeds, above_threshold, below_threshold])
    result = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    actual = result.orderBy("vec_id").toPandas().n_links
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.93 * expected.sum()


def test_large_duplicate_clusters_are_counted_exactly_across_tiles(spark, either_size):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(100, 64))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 80, axis=0), 0.995, rng
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:10], *[base_vectors[1:2]] * 30])
    )
    adjacency = exact_adjacency_matrix(vectors)
    root_by_id = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in root_by_id.items()
    ]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(vectors_df, index=PivotIndex(tile_size=16))
    assert collect_sorted_tuples(result) == sort_rows(expected)


def test_unrelated_vectors_rarely_share_an_inverted_list(spark):
    index, n_vectors = PivotIndex(), 3000
    vectors_df = table(
        spark, enumerate(np.random.default_rng(0).normal(size=(n_vectors, 64)).tolist())
    )
    schema = "embedding array<double>, nearest array<int>"
    indexed_df = map_batches(vectors_df.select("embedding"), index.describe, schema)
    list_sizes = (
        indexed_df.select(explode(index.lists()).alias("list")).groupBy("list").count()
    )
    n_collisions = list_sizes.selectExpr("sum(count * (count - 1))").first()[0]
    assert n_collisions < n_vectors * (n_vectors - 1) / 5000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    singletons = [(i, 0, i, True) for i in (*range(12), 22)]
    expected = sort_rows([*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(table(spark, rows)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
