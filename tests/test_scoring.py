"""Tests for cohort scoring with non-basketball categories and cohorts."""

import pytest

from formbook.operators.nesting import flatten, nest
from formbook.operators.scoring import Baseline, Category

CATEGORIES = [
    Category("sales", "sales"),
    Category("faults", "fault_rate", attempts="orders", lower_is_better=True),
]
SCHEMA = "shop string, region string, sales double, fault_rate double, orders double"


def scores(spark, baseline_rows, rows_to_score=None):
    baseline = Baseline(
        spark.createDataFrame(baseline_rows, SCHEMA), ["region"], CATEGORIES
    )
    rows = baseline.with_scores(
        spark.createDataFrame(rows_to_score or baseline_rows, SCHEMA)
    ).collect()
    return {row.shop: row for row in rows}


def test_scores_account_for_direction_and_volume(spark, either_size):
    shops = [
        ("a", None, None, 0.1, 10.0),
        ("b", None, 2.0, 0.2, 99.0),
        ("c", None, 4.0, 0.3, 10.0),
    ]
    shop_a = scores(spark, shops)["a"]
    assert (shop_a.z_sales, shop_a.n_sales, shop_a.faults_impact) == pytest.approx(
        (-1, -1, -1)
    )
    assert (
        shop_a.z_faults,
        shop_a.z_total,
        shop_a.z_sum,
        shop_a.n_total,
    ) == pytest.approx((1, 0, 0, 0))


def test_constant_values_have_null_z_scores_despite_rounding_in_mean(spark):
    shops = [(str(i), "north", 0.1, 0.1, float(i)) for i in range(1000)]
    results = {
        (r.z_sales, r.z_faults, r.z_total, r.n_total)
        for r in scores(spark, shops).values()
    }
    assert results == {(None, None, 0.0, 0.0)}


def test_category_score_is_null_when_squared_value_overflows(spark):
    scores_by_shop = scores(
        spark, [("a", "north", 1e200, 0.1, 1.0), ("b", "north", 1.0, 0.3, 1.0)]
    )
    assert (scores_by_shop["a"].z_sales, scores_by_shop["a"].n_total) == (
        None,
        pytest.approx(1),
    )


def test_rows_outside_baseline_are_scored_without_clipping(spark):
    baseline_rows = [("a", "north", 0.0, 0.5, 1.0), ("b", "north", 2.0, 0.5, 1.0)]
    scores_by_shop = scores(
        spark,
        baseline_rows,
        [("big", "north", 11.0, 0.9, 5.0), ("far", "south", 1.0, 0.5, 1.0)],
    )
    assert (
        scores_by_shop["big"].n_sales,
        scores_by_shop["big"].faults_impact,
    ) == pytest.approx((10, 0))
    assert (scores_by_shop["far"].z_total, scores_by_shop["far"].n_total) == (
        None,
        None,
    )


def test_nest_and_flatten_round_trip(spark):
    flat_df = spark.createDataFrame([(1, 0.5, None)], "id int, z_a double, z_b double")
    nested_df = nest(flat_df, "scores", ["a", "b"], prefix="z_")
    assert nested_df.first().asDict(recursive=True) == {
        "id": 1,
        "scores": {"a": 0.5, "b": None},
    }
    assert (
        flatten(nested_df, {"scores": "z_"}).first().asDict()
        == flat_df.first().asDict()
    )
