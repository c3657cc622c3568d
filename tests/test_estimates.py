"""The approximate reports stay within their stated error bounds."""

import math

import numpy as np
import pytest

from formbook.archive_sql import SCORED
from formbook.basketball import Z_COLUMNS
from formbook.operators.neighbours import approximate_neighbours
from formbook.plans.aging import age_curve_intervals
from formbook.plans.comparables import approx_similar_seasons
from formbook.plans.summaries import (
    PERCENTS,
    approx_distinct_players,
    approx_season_quantiles,
)
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_record, write_tables


@pytest.fixture
def scores(data_dir):
    return run_sql(f"FROM {SCORED}", data_dir).to_pandas().set_index("record_id")


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, scores):
    rows = approx_season_quantiles(spark, data_dir).collect()
    assert len(rows) == len(PERCENTS) * scores.season.nunique()
    for row in rows:
        values = np.sort(scores.z_total[scores.season == row.season])
        min_rank = math.floor(len(values) * (row.percent - 0.5) / 100)
        max_rank = math.ceil(len(values) * (row.percent + 0.5) / 100)
        assert row.row_count == len(values)
        assert (
            values[max(min_rank, 1) - 1] - 1e-9
            <= row.z_cutoff
            <= values[max_rank - 1] + 1e-9
        )


def test_distinct_player_counts_are_within_five_percent(spark, data_dir, scores):
    rows = approx_distinct_players(spark, data_dir).collect()
    assert {
        row.season: row.row_count for row in rows
    } == scores.season.value_counts().to_dict()
    lookback_years = {"players": 0, "players_five_seasons": 4, "players_to_date": 999}
    for row in rows:
        for column, lookback in lookback_years.items():
            exact = scores.name[
                scores.season.between(row.season - lookback, row.season)
            ].nunique()
            assert row[column] == pytest.approx(exact, rel=0.05, abs=2)


def test_interval_widths_match_player_clustered_standard_errors(
    spark, data_dir, scores
):
    intervals = age_curve_intervals(spark, data_dir).toArrow()
    assert intervals.num_rows == scores.age.nunique()
    for row in intervals.to_pandas().itertuples():
        age_group = scores[scores.age == row.age]
        values = age_group.z_total
        assert (row.row_count, row.players) == (
            len(age_group),
            age_group.name.nunique(),
        )
        assert row.z_avg == pytest.approx(values.mean())
        std_error = np.linalg.norm(
            (values - row.z_avg).groupby(age_group.name).sum()
        ) / len(age_group)
        if row.players >= 200:
            assert std_error <= row.z_avg - row.z_low <= 3 * std_error
            assert std_error <= row.z_high - row.z_avg <= 3 * std_error
        else:
            assert values.min() - 1e-9 <= row.z_low <= row.z_high <= values.max() + 1e-9
            assert row.players < 30 or row.z_high - row.z_low >= 2 * std_error
    assert_same_rows(age_curve_intervals(spark, data_dir), intervals)


def test_similar_seasons_have_high_recall_against_exact_search(spark, data_dir, scores):
    profiles = scores[Z_COLUMNS].fillna(0)
    matches = approx_similar_seasons(spark, data_dir).toArrow().to_pandas()
    matches = matches.sort_values(["record_id", "distance", "match_id"])
    assert list(matches.place) == [1, 2, 3, 4, 5] * len(scores)
    assert not matches.duplicated(["record_id", "match_id"]).any()
    assert (
        scores.name[matches.record_id].values != scores.name[matches.match_id].values
    ).all()
    diffs = (
        profiles.loc[matches.record_id].values - profiles.loc[matches.match_id].values
    )
    np.testing.assert_allclose(
        matches.distance, np.linalg.norm(diffs, axis=1), atol=1e-9
    )

    points = profiles.to_numpy()
    owners = scores.name.factorize()[0]
    kth_distances = {
        record_id: np.partition(
            np.linalg.norm(points[owners != owner] - point, axis=1), 4
        )[4]
        for record_id, point, owner in zip(scores.index, points, owners, strict=True)
    }
    assert (
        matches.distance <= matches.record_id.map(kth_distances) + 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize("strangers", [0, 2, 7])
def test_neighbour_lists_are_complete_under_extreme_owner_skew(spark, strangers):
    df = spark.range(5000 + strangers).selectExpr(
        "id",
        "greatest(id, 4999) AS owner",
        "array(sin(id), cos(id * 3), sin(id * 7)) AS vector",
    )
    matches = approximate_neighbours(df, dimensions=3, k=5).toArrow().to_pandas()
    assert not matches.duplicated(["id", "match_id"]).any()
    assert (matches.id < 5000).sum() == 5000 * min(strangers, 5)
    assert (matches.id >= 5000).sum() == 5 * strangers


def test_matches_do_not_depend_on_batch_size_or_partitioning(spark, set_conf):
    vector_sql = ", ".join(f"sin(id * {axis + 1}.1)" for axis in range(9))
    df = spark.range(9000).selectExpr(
        "id", "id div 3 AS owner", f"array({vector_sql}) AS vector"
    )
    baseline = approximate_neighbours(df, dimensions=9, k=5, curves=2).toArrow()
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    set_conf("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        approximate_neighbours(df.repartition(5), 9, 5, curves=2), baseline
    )


def test_rows_in_a_same_owner_run_are_matched_by_distance_not_id(spark):
    df = spark.range(9010).selectExpr(
        "id",
        "if(id BETWEEN 5000 AND 8999, -1, id) AS owner",
        "array(if(id < 5000, 3D, 0D) + id / 1e6) AS vector",
    )
    matches = approximate_neighbours(df, dimensions=1, k=5).where(
        "id BETWEEN 5000 AND 8999"
    )
    # Up to 576 rows at each end of the run find distant candidates along a curve and keep those.
    assert matches.where("distance < 1").count() >= (4000 - 2 * 576) * 5


def test_interval_width_is_stable_when_one_player_is_added(spark, tmp_path):
    def get_interval_width(num_players: int) -> float:
        names = [f"P{min(n, num_players - 1)}" for n in range(300)]
        records = [
            make_record(n, name, 2000, pts=5.0 + 20 * (n >= 200))
            for n, name in enumerate(names)
        ]
        data_dir = write_tables(tmp_path / str(num_players), player_seasons=records)
        return (
            age_curve_intervals(spark, data_dir).selectExpr("z_high - z_low").first()[0]
        )

    assert get_interval_width(199) == pytest.approx(get_interval_width(200), rel=0.05)
