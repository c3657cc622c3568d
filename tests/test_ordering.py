"""Sliced windows match standard window functions and split skewed groups into small slices."""

import random

import pytest
from pyspark.sql.functions import expr

from formbook.operators.ordering import (
    lead_scan,
    position,
    lag_scan,
    running_total,
    scan_in_order,
    slice_groups,
    order_statistics,
    with_ranks,
)
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    groups = ["hot"] * 4 + [None] * 2
    values = [7.0] * 6 + [None, float("nan"), 0.0, -0.0]
    records = [
        (
            row_id,
            rng.choice([*groups, *map(str, rng.sample(range(300), 4))]),
            rng.choice([*values, *(rng.gauss(0, 9) for _ in range(8))]),
            rng.randint(1, 4),
        )
        for row_id in range(3000)
    ]
    return spark.createDataFrame(
        records, "id bigint, g string, x double, w bigint"
    ).cache()


@pytest.mark.parametrize("by", [["g"], []])
def test_scans_match_window_functions(rows, by, either_size):
    scans = {
        "place": position(),
        "total": running_total("w"),
        "before": lag_scan("id", "x"),
        "after": lead_scan("id"),
    }
    window = f"OVER ({'PARTITION BY g' if by else ''} ORDER BY x, id)"
    expected_df = rows.selectExpr(
        "*",
        f"bigint(row_number() {window}) AS place",
        f"sum(w) {window} AS total",
        f"lag(struct(id, x)) {window} AS before",
        f"lead(struct(id)) {window} AS after",
    )
    assert_same_rows(scan_in_order(rows, by, ["x", "id"], **scans), expected_df)


def test_ranks_match_window_functions(rows, either_size):
    expected_df = rows.selectExpr(
        "*",
        "bigint(rank() OVER (PARTITION BY g ORDER BY -x)) AS within",
        "bigint(rank() OVER (ORDER BY -x)) AS overall",
    )
    assert_same_rows(with_ranks(rows, ["-x"], within=["g"], overall=[]), expected_df)


def test_weighted_order_statistics_are_exact(rows, either_size):
    rows = rows.dropna(subset="x")
    actual_df = order_statistics(
        rows, ["g"], "x", "w", low="1", middle="(n + 1) div 2", high="n"
    )
    expected_df = (
        rows.groupBy("g")
        .agg(expr("sort_array(flatten(collect_list(array_repeat(x, int(w))))) AS xs"))
        .selectExpr(
            "g",
            "xs[0] low",
            "xs[(size(xs) - 1) div 2] middle",
            "element_at(xs, -1) high",
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_only_skewed_groups_are_split_and_slices_are_balanced(rows, as_if_huge):
    sliced_df, _ = slice_groups(rows, ["g"], ["x", "id"])
    slice_counts = sliced_df.groupBy("g", "_is_split", "_slice").count().collect()
    assert {row.g for row in slice_counts if row["_is_split"]} == {"hot", None}
    assert max(row["count"] for row in slice_counts) < 3000 / 8


def test_empty_input_returns_empty_output(rows, as_if_huge):
    empty_df = rows.filter("id < 0")
    assert scan_in_order(empty_df, ["g"], ["id"], place=position()).isEmpty()
    assert with_ranks(empty_df, ["x"], overall=[]).isEmpty()
    assert order_statistics(empty_df, ["g"], "x", low="1").isEmpty()
