"""Recurring pairs are verified where their members are co-located, without dropping any pair."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from formbook.operators import matching
from formbook.plans.teams import teammate_pairs
from formbook.plans.teams_sql import TEAMMATE_PAIRS_SQL
from formbook.runtime import BROADCAST_BYTES
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_record, write_tables
from tests.traffic import collect_with_bytes_transferred


def test_pairs_from_stable_groups_are_not_shuffled(spark, tmp_path):
    num_clubs, club_size, num_years = 20, 60, 6
    memberships_df = spark.range(num_clubs * club_size).selectExpr(
        "md5(string(id)) AS who",
        f"explode(sequence(1, {num_years})) AS year",
        f"id div {club_size} AS club",
    )
    pairs, bytes_transferred = collect_with_bytes_transferred(
        spark,
        tmp_path / "log",
        lambda: matching.find_recurring_pairs(
            memberships_df, "who", "year", "club", min_periods=3
        ),
    )
    assert pairs["periods"].to_pylist() == [[1, 2, 3, 4, 5, 6]] * (
        num_clubs * club_size * (club_size - 1) // 2
    )
    assert bytes_transferred < 300 * num_clubs * club_size * num_years


def test_members_are_paired_once_regardless_of_group_count(spark, monkeypatch):
    for limit_name, value in {
        "_SHARD_MEMBERS": 4,
        "_LISTED_GROUPS": 7,
        "_SMALL_GROUP": 9,
    }.items():
        monkeypatch.setattr(matching, limit_name, value)
    rng = random.Random(6)
    memberships = {
        (rng.randrange(40), rng.randrange(6), rng.choice("AAABCD")) for _ in range(350)
    }
    years_by_pair = defaultdict(set)
    for (a, *group_a), (b, *group_b) in combinations(sorted(memberships), 2):
        if group_a == group_b:
            years_by_pair[a, b].add(group_a[0])
    expected = sorted(
        (*pair, sorted(years))
        for pair, years in years_by_pair.items()
        if len(years) >= 3
    )

    memberships_df = spark.createDataFrame(
        list(memberships), "who int, year int, club string"
    )
    actual_df = matching.find_recurring_pairs(
        memberships_df, "who", "year", "club", min_periods=3
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_membership_list_is_shuffled_once_for_stable_small_groups(spark, tmp_path):
    num_clubs, club_size, num_years = 100, 4, 40
    memberships_df = spark.range(num_clubs * club_size).selectExpr(
        "md5(string(id)) AS who",
        f"explode(sequence(1, {num_years})) AS year",
        f"id div {club_size} AS club",
    )
    pairs, bytes_transferred = collect_with_bytes_transferred(
        spark,
        tmp_path / "log",
        lambda: matching.find_recurring_pairs(
            memberships_df, "who", "year", "club", min_periods=3
        ),
    )
    assert pairs.num_rows == num_clubs * club_size * (club_size - 1) // 2
    assert bytes_transferred < 60 * num_clubs * club_size * num_years


@pytest.mark.parametrize("min_periods", [1, 3])
def test_pairs_in_multiple_buckets_are_not_duplicated(spark, monkeypatch, min_periods):
    for limit_name, value in {
        "_SHARD_MEMBERS": 4,
        "_SMALL_GROUP": 9,
        "_VENUE_PERIODS": 3,
    }.items():
        monkeypatch.setattr(matching, limit_name, value)
    rng = random.Random(7)
    memberships = {
        (rng.randrange(40), rng.randrange(8), rng.choice("AAABCD")) for _ in range(400)
    }
    years_by_pair = defaultdict(set)
    for (a, *group_a), (b, *group_b) in combinations(sorted(memberships), 2):
        if group_a == group_b:
            years_by_pair[a, b].add(group_a[0])
    expected = [
        (*pair, sorted(years))
        for pair, years in years_by_pair.items()
        if len(years) >= min_periods
    ]

    memberships_df = spark.createDataFrame(
        list(memberships), "who int, year int, club string"
    )
    actual_df = matching.find_recurring_pairs(
        memberships_df, "who", "year", "club", min_periods
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_teammates_are_not_shuffled_once_per_shared_season(spark, tmp_path, set_conf):
    set_conf(BROADCAST_BYTES, "20000")
    num_players, num_years = 120, 20
    records = [
        make_record(
            player_id * num_years + year,
            f"Al {player_id}",
            1990 + year,
            team=f"T{player_id // 30}",
        )
        for player_id in range(num_players)
        for year in range(num_years)
    ]
    data_dir = write_tables(tmp_path / "data", player_seasons=records)
    pairs, bytes_transferred = collect_with_bytes_transferred(
        spark, tmp_path / "log", lambda: teammate_pairs(spark, data_dir)
    )
    assert_same_rows(pairs, run_sql(TEAMMATE_PAIRS_SQL, data_dir))
    assert bytes_transferred < 400 * len(records)


def test_teammate_values_are_not_broadcast(spark, sample_dir, capsys):
    teammate_pairs(spark, sample_dir).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_teammate_pairs_handles_nulls_and_duplicates(spark, tmp_path, either_size):
    points = {("Al", "T0"): 1.0, ("Bo", "T0"): 1.0, (None, "T0"): 0.0}
    points |= {("Cy", None): -1.0, ("Di", None): -1.0}
    records = [
        {
            "record_id": record_id,
            "name": name,
            "season": season,
            "team": team,
            "pts": pts,
        }
        for record_id, ((name, team), pts) in enumerate(points.items())
        for season in (None, 2000, 2001)
    ]
    pairs_df = teammate_pairs(spark, write_tables(tmp_path, player_seasons=records * 2))
    z_score = (9 / 8) ** 0.5
    assert list(map(tuple, pairs_df.collect())) == [
        ("Al", "Bo", 3, 2000, 2001, pytest.approx(6 * z_score))
    ]


def test_empty_archive_returns_no_teammate_pairs(spark, tmp_path):
    assert teammate_pairs(spark, write_tables(tmp_path, player_seasons=[])).isEmpty()
