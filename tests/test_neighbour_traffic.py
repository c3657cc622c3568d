"""Nearest-neighbour search transfers few bytes per row and finds matches across cell boundaries."""

import numpy as np

from formbook.operators.neighbours import approximate_neighbours
from tests.compare import assert_same_rows
from tests.traffic import collect_with_bytes_transferred


def test_multi_cell_search_limits_bytes_transferred_per_row(spark, tmp_path, set_conf):
    num_rows = 40_000
    vector_sql = ", ".join(f"xxhash64(id, {axis}) / 5e18" for axis in range(9))
    df = spark.range(num_rows).selectExpr(
        "id", "id div 3 AS owner", f"array({vector_sql}) AS vector"
    )
    result, bytes_transferred = collect_with_bytes_transferred(
        spark, tmp_path / "log", lambda: approximate_neighbours(df, 9, 5)
    )
    assert bytes_transferred < 700 * num_rows

    points = np.stack(df.toArrow().sort_by("id")["vector"].to_numpy())
    matches = result.to_pandas().sort_values(["id", "place"])
    assert (
        len(matches) == 5 * num_rows
        and not matches.duplicated(["id", "match_id"]).any()
    )
    distances = np.linalg.norm(points[matches.id] - points[matches.match_id], axis=1)
    np.testing.assert_allclose(matches.distance, distances)
    hits = []
    for row_id in range(0, num_rows, 100):
        candidates = points[np.arange(num_rows) // 3 != row_id // 3]
        kth_distance = np.partition(
            np.linalg.norm(candidates - points[row_id], axis=1), 4
        )[4]
        hits.extend(distances[5 * row_id : 5 * row_id + 5] <= kth_distance + 1e-9)
    assert np.mean(hits) >= 0.9

    set_conf("spark.sql.shuffle.partitions", "3")
    repartitioned_result = approximate_neighbours(df.repartition(5), 9, 5).where(
        "id < 2000"
    )
    assert_same_rows(repartitioned_result, result.sort_by("id").slice(0, 5 * 2000))


def test_identical_vectors_each_get_k_neighbours(spark):
    df = spark.range(30_000).selectExpr(
        "id", "least(id, 20000) AS owner", "array(1D) AS vector"
    )
    matches = (
        approximate_neighbours(df, dimensions=1, k=5, curves=1).toArrow().to_pandas()
    )
    assert (
        len(matches) == 5 * 30_000 and not matches.duplicated(["id", "match_id"]).any()
    )
    assert (matches.id.clip(upper=20000) != matches.match_id.clip(upper=20000)).all()
    assert (matches.distance == 0).all()
