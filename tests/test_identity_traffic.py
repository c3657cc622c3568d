"""Name matching shuffles payload columns only for rows that have a candidate match."""

from formbook.operators.matching import find_one_edit_pairs
from tests.traffic import collect_with_bytes_transferred


def test_rows_without_candidate_matches_are_not_shuffled(spark, tmp_path):
    num_rows, array_length = 2000, 500
    df = spark.range(num_rows).selectExpr(
        "id",
        "if(id < 2, concat('twin', id), left(md5(string(id)), 12)) AS form",
        f"transform(sequence(1, {array_length}), i -> xxhash64(id, i)) AS details",
    )
    pairs, bytes_transferred = collect_with_bytes_transferred(
        spark, tmp_path / "log", lambda: find_one_edit_pairs(df, "form")
    )
    assert [(pair["a"]["id"], pair["b"]["id"]) for pair in pairs.to_pylist()] == [
        (0, 1)
    ]
    assert bytes_transferred < 1.5 * num_rows * array_length * 8
