"""End-to-end tests for the clean, score and trend jobs, from raw files to catalog tables."""

import math
import uuid

import pytest

from formbook.basketball import BOX_SCORE, CATEGORY_NAMES
from formbook.ingest import get_valid_rows, clean_exports
from formbook.jobs.clean import run_clean
from formbook.jobs.handover import publish_tables
from formbook.jobs.rebuild import run_rebuild
from formbook.jobs.score import run_score
from formbook.jobs.trend import read_trends, compute_value_trends
from formbook.plans.workings import nested_score_records
from formbook.sources.text import read_staged
from tests.compare import assert_same_rows
from tests.made_up import HEADER, export_line, make_record, write_files, write_tables
from tests.three_seasons import EXPECTED_CATEGORY_SCORES, EXPORTS, EXPECTED_TOTALS

NAN = float("nan")


def near(expected):
    return pytest.approx(expected, abs=1e-6, nan_ok=True)


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / 'database'}'")
    return name


@pytest.fixture
def staging(tmp_path):
    return str(tmp_path / "staging")


def test_clean_changes_only_markers_and_empty_fields(spark, tmp_path, staging):
    # Synthetic malformed lines.
    lines = [
        "",
        " \t",
        HEADER,
        " Rk,x",
        "a*,,,,b,",
        ",*,",
        '"q, r",\\"s\\ ',
        "é \x00",
        "*",
    ]
    files = {
        "season_1980.csv": lines,
        "season_20169 +%.bak": ["x", "x"],
        "season_1979.csv": ["y"],
    }
    run_clean(
        spark, write_files(tmp_path / "raw", {**files, "notes_1990": ["z"]}), staging
    )
    expected = [" Rk,x", "a,0,0,0,b,", ",0,", '"q, r",\\"s\\ ', "é \x00", ""]
    assert sorted(map(tuple, read_staged(spark, staging).collect())) == sorted(
        [(1980, f"1980,{line}") for line in expected] + [(2016, "2016,x")] * 2
    )


def test_clean_accepts_custom_years_and_file_prefix(spark, tmp_path, staging):
    raw_dir = write_files(
        tmp_path / "raw", {"league.1970_a": ["a"], "league.1972_a": ["b"]}
    )
    run_clean(spark, raw_dir, staging, years=range(1969, 1972), prefix="league.")
    assert [tuple(row) for row in read_staged(spark, staging).collect()] == [
        (1970, "1970,a")
    ]


def test_clean_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, staging, set_conf
):
    write_files(
        tmp_path / "staging", {"year=1999/old.csv": ["old"], "_temporary/0/half": ["x"]}
    )
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    run_clean(spark, write_files(tmp_path / "raw", EXPORTS), staging)
    subdirs = {path.name for path in (tmp_path / "staging").iterdir() if path.is_dir()}
    assert subdirs == {"year=1980", "year=1981", "year=1982"}


def test_rebuild_without_exports_fails_before_writing(
    spark, tmp_path, staging, database
):
    write_files(tmp_path / "staging", {"year=1999/old.csv": ["old"]})
    with pytest.raises(FileNotFoundError):
        run_rebuild(
            spark,
            write_files(tmp_path / "raw", {"season_1970": ["x"]}),
            staging,
            database,
        )
    assert (tmp_path / "staging/year=1999/old.csv").exists()
    assert not spark.catalog.tableExists(f"{database}.player")


def test_rebuild_produces_expected_scores_and_trends(
    spark, tmp_path, staging, database
):
    run_rebuild(spark, write_files(tmp_path / "raw", EXPORTS), staging, database)

    player_df = spark.table(f"{database}.player")
    assert len(player_df.columns) == 51
    assert player_df.columns[:7] == [
        "experience",
        "name",
        "year",
        "age",
        "position",
        "team",
        "GP",
    ]
    rows = {(row.name, row.year): row for row in player_df.collect()}
    assert rows.keys() == EXPECTED_TOTALS.keys()
    for key, row in rows.items():
        assert (row.experience, row.zTOT, row.nTOT) == near(EXPECTED_TOTALS[key])
    for category, expected in EXPECTED_CATEGORY_SCORES.items():
        assert [rows["Ada North", 1980][prefix + category] for prefix in "zn"] == near(
            expected
        )

    stat_columns = ["valueZ_count", "valueZ_mean", "valueZ_stddev"]
    stat_columns += ["deltaZ_count", "deltaZ_mean", "deltaZ_max", "deltaZ_min"]
    trends = {
        (row.trend, row.ageOrExp): [row[column] for column in stat_columns]
        for row in read_trends(spark, database).collect()
    }
    assert len(trends) == 10
    assert trends["age_trend", 22] == near([2, 0.317773, 4.736408, 2, NAN, NAN, NAN])
    assert trends["age_trend", 23] == near(
        [3, 1.011391, 5.546054, 3, NAN, NAN, -0.196569]
    )
    assert trends["age_trend", 26] == near([1, 0.644102, NAN, 1, *[-2.483996] * 3])
    assert trends["exp_trend", 1] == near(
        [4, 0.989733, 5.439312, 4, 2.08585, 4.792211, -0.196569]
    )


def test_rebuild_recovers_from_partial_output_of_an_interrupted_run(
    spark, tmp_path, staging, database
):
    raw_dir = write_files(tmp_path / "raw", EXPORTS)
    write_files(
        tmp_path / "database", {"player/half.parquet": ["x"], "exp_trend/half": ["x"]}
    )
    run_rebuild(spark, raw_dir, staging, database)
    first_result = read_trends(spark, database).toArrow()
    run_rebuild(spark, raw_dir, staging, database)
    assert_same_rows(read_trends(spark, database), first_result)


def test_quoted_and_unquoted_names_share_one_career(spark, tmp_path, staging, database):
    records = [
        make_record(1, '"Bo East"', 1980, age=20),
        make_record(2, "Bo East", 1980, age=25),
    ]
    lines = list(map(export_line, records))
    run_clean(spark, write_files(tmp_path / "raw", {"season_1980": lines}), staging)
    run_score(spark, staging, database)
    rows = spark.table(f"{database}.player").select("name", "experience").collect()
    assert sorted(map(tuple, rows)) == [("Bo East", 0), ("Bo East", 5)]


def test_score_reports_rejected_lines_and_sets_undefined_scores_to_nan(
    spark, tmp_path, staging, database
):
    valid_lines = [
        f"1979,{export_line(make_record(i, 'Al', 1979, fg3=0.1))}" for i in range(3)
    ]
    files = {
        "year=1979/a b.csv": [f'"{valid_lines[0]}"', "1979,short"],
        "1985/older-form": valid_lines[1:],
    }
    non_data_files = {
        "_temporary/0/half": valid_lines,
        "_SUCCESS": [],
        "README": ["stray"],
    }
    write_files(tmp_path / "staging", {**files, **non_data_files})
    run_score(spark, staging, database)

    (rejected,) = spark.table(f"{database}.player_rejected").collect()
    assert (rejected.line, rejected.reason) == ("1979,short", "too_few_fields")
    assert rejected.file_path.endswith("year=1979/a b.csv")
    rows = spark.table(f"{database}.player").collect()
    assert [row.year for row in rows] == [1979] * 3
    assert all(
        math.isnan(row[column])
        for row in rows
        for column in ("z3P", "n3P", "zTOT", "nTOT")
    )
    assert sum(row.zPTS for row in rows) == near(0)


def test_constant_shooting_rate_propagates_nan_to_normalised_total_only(
    spark, tmp_path, database
):
    lines = [export_line(make_record(i, "Al", 1980, ft_pct=0.7)) for i in range(3)]
    raw_dir = write_files(tmp_path / "raw", {"season_1980": lines})
    run_rebuild(spark, raw_dir, str(tmp_path / "staging"), database)
    for row in spark.table(f"{database}.player").collect():
        assert [column for column, x in row.asDict().items() if x != x] == [
            "zFT",
            "nFT",
            "nTOT",
        ]
    trend = read_trends(spark, database).first()
    assert math.isnan(trend.valueN_mean) and not math.isnan(trend.valueZ_mean)


def test_nested_records_contain_expected_scores(spark, tmp_path):
    raw_rows = [(name, line) for name, lines in EXPORTS.items() for line in lines]
    valid_df = get_valid_rows(
        clean_exports(spark.createDataFrame(raw_rows, ["file_name", "line"]))
    )
    records = [{**row.asDict(), "season": row.year} for row in valid_df.collect()]
    nested_df = nested_score_records(
        spark, write_tables(tmp_path, player_seasons=records)
    )
    rows = {(row.name, row.season): row for row in nested_df.collect()}
    for source in records:
        row = rows[source["name"], source["season"]]
        assert row.raw_stats.asDict() == {
            measure: source[measure] for measure in BOX_SCORE
        }
        assert (row.z_total, row.n_total) == near(
            EXPECTED_TOTALS[row.name, row.season][1:]
        )
    ada = rows["Ada North", 1980]
    for category, expected in zip(
        CATEGORY_NAMES, EXPECTED_CATEGORY_SCORES.values(), strict=True
    ):
        assert (ada.z_scores[category], ada.n_scores[category]) == near(expected)


def test_publish_creates_managed_tables_and_leaves_others_unchanged(
    spark, tmp_path, staging, database
):
    spark.range(3).write.saveAsTable(f"{database}.player_rejected")
    spark.range(1).write.saveAsTable(
        f"{database}.player", path=str(tmp_path / "database/player")
    )
    run_clean(spark, write_files(tmp_path / "raw", EXPORTS), staging)
    audit = publish_tables(spark, staging, database).toArrow()
    assert_same_rows(publish_tables(spark, staging, database), audit)

    column_stats = {
        (row["table_name"], row["column_name"]): row for row in audit.to_pylist()
    }
    assert len(column_stats) == 93 and all(
        row["managed"] for row in column_stats.values()
    )
    z_total_stats = list(column_stats["player", "zTOT"].values())
    assert z_total_stats[2:] == [
        41,
        "double",
        True,
        12,
        0,
        near(-3.994182),
        near(7.287951),
    ]
    assert column_stats["exp_trend", "deltaZ_mean"]["nan_count"] == 1
    assert spark.table(f"{database}.player_rejected").count() == 3
    spark.sql(f"DROP TABLE {database}.player")
    assert not (tmp_path / "database/player").exists()


def test_empty_tables_are_published_with_full_schema(
    spark, tmp_path, staging, database
):
    write_files(tmp_path / "staging", {"year=1980/a.csv": ["short"]})
    audit = (
        publish_tables(spark, staging, database)
        .select("row_count", "nan_count", "lowest")
        .collect()
    )
    assert list(map(tuple, audit)) == [(0, 0, None)] * 93


def test_score_fails_on_incomplete_staging_data(spark, tmp_path, staging, database):
    write_files(
        tmp_path / "staging", {"year=1980/done.csv": ["x"], "_temporary/0/half": ["y"]}
    )
    with pytest.raises(FileNotFoundError, match="no finished staging data"):
        run_score(spark, staging, database)
    assert not spark.catalog.tableExists(f"{database}.player")


def test_trends_count_all_duplicate_rows(spark, as_if_huge):
    rows = [("Al", 0, 1990, "T", 20, 1.0, 1.0)] + [
        ("Al", 1, 1991, None, 21, 4.0, NAN)
    ] * 300
    schema = "name string, experience int, year int, team string, age int, zTOT double, nTOT double"
    trends = compute_value_trends(spark.createDataFrame(rows, schema))
    row = trends.filter("axis = 'age' AND ageOrExp = 21").first()
    assert (row.deltaZ_count, row.deltaZ_mean, row.deltaZ_max) == near(
        (300, 3 / 300, 3)
    )
    assert (row.deltaN_count, row.deltaN_min) == near((300, NAN))
