"""Tests for the physical plan properties that the library relies on at scale."""

import re

from formbook.ingest import clean_exports
from formbook.plans.aging import peak_ages
from formbook.plans.careers import career_changes
from formbook.plans.exports import parse_staged_rows
from formbook.plans.rankings import season_leaders, season_percentiles
from formbook.plans.scores import score_seasons, season_moments
from formbook.runtime import MIN_SLICE_ROWS
from formbook.sources.tables import read_table
from formbook.sources.text import read_staged, write_staged


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each shuffle in the plan."""
    exchanges = re.findall(r"- Exchange (?:\w+\((.*), \d+\)|SinglePartition)", plan)
    return [re.sub(r"#\w+", "", keys) for keys in exchanges]


def test_scoring_and_parsing_use_no_shuffles_or_python_udfs(spark, sample_dir, capsys):
    for report in (score_seasons, parse_staged_rows):
        plan = get_query_plan(report(spark, sample_dir), capsys)
        assert get_shuffle_keys(plan) == [] and "Python" not in plan


def test_season_moments_prunes_unused_columns(spark, sample_dir, capsys):
    plan = get_query_plan(season_moments(spark, sample_dir), capsys)
    assert len(re.search(r"FileScan parquet \[(.*?)\]", plan).group(1).split(",")) == 10


def test_career_changes_and_percentiles_each_shuffle_once_by_slice(
    spark, awkward_dir, capsys, set_conf
):
    set_conf(MIN_SLICE_ROWS, "8")
    assert get_shuffle_keys(
        get_query_plan(career_changes(spark, awkward_dir), capsys)
    ) == ["name, _slice"]
    assert get_shuffle_keys(
        get_query_plan(season_percentiles(spark, awkward_dir), capsys)
    ) == ["_band, _spread"]


def test_peak_ages_preaggregates_by_season_before_shuffling_by_name(
    spark, sample_dir, capsys
):
    assert get_shuffle_keys(get_query_plan(peak_ages(spark, sample_dir), capsys))[
        -2:
    ] == ["name", "name, season"]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    pre_shuffle_plan = get_query_plan(season_leaders(spark, sample_dir), capsys).split(
        "- Exchange "
    )[1]
    assert re.search(r"WindowGroupLimit .* 10, Partial", pre_shuffle_plan)


def test_year_filter_prunes_staged_partitions(spark, sample_dir, tmp_path, capsys):
    write_staged(
        clean_exports(read_table(spark, sample_dir, "season_lines")), str(tmp_path)
    )
    plan = get_query_plan(
        read_staged(spark, str(tmp_path)).filter("year = 1990"), capsys
    )
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 1990", plan)
