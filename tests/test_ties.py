"""Scores that differ only by floating-point rounding are treated as ties."""

from formbook.basketball import COUNTING_CATEGORIES
from formbook.plans.careers import most_improved
from formbook.plans.rankings import season_leaders
from tests.made_up import make_record, write_tables


def test_leader_scores_tie_across_categories_and_two_player_seasons(spark, tmp_path):
    records = []
    for season in range(2000, 2020):
        leader = make_record(2 * season, "Al", season, fg_pct=0.5, ft_pct=0.5)
        runner_up_stats = {
            c.column: leader[c.column] - c.sign * season / 7000
            for c in COUNTING_CATEGORIES
        }
        records += [
            leader,
            {**leader, **runner_up_stats, "record_id": 2 * season + 1, "name": "Bo"},
        ]
    data_dir = write_tables(tmp_path, player_seasons=records)
    assert {row.best_category for row in season_leaders(spark, data_dir).collect()} == {
        "fg3"
    }
    assert most_improved(spark, data_dir).isEmpty()
