"""CLI tests that run against the shared test SparkSession."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from formbook.cli import main
from formbook.runtime import shared_folder
from tests.made_up import write_files
from tests.three_seasons import EXPORTS


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr("formbook.cli.open_session", lambda name, hive: spark)


def test_clean_score_and_trend_run_end_to_end(spark, tmp_path):
    staging_dir = str(tmp_path / "staging")
    main(
        [
            "clean",
            write_files(tmp_path / "raw", EXPORTS),
            staging_dir,
            "--years",
            "1981",
            "1982",
        ]
    )
    main(["score", staging_dir])
    main(["trend"])
    assert spark.table("default.player").count() == 8
    assert spark.table("default.exp_trend").count() == 2


def test_report_accepts_options_and_cleans_up_work_dirs(spark, sample_dir, tmp_path):
    def list_work_dirs() -> set[str]:
        shared_dir = Path(urlparse(shared_folder(spark)).path)
        return {
            path.name
            for path in shared_dir.iterdir()
            if not path.name.startswith("rdd-")
        }

    dirs_before = list_work_dirs()
    output_dir = str(tmp_path / "result")
    main(
        [
            "report",
            "leader_comparables",
            sample_dir,
            "--set",
            "size=2",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).count() == 2 * 48
    assert list_work_dirs() == dirs_before


def test_report_runs_ad_hoc_sql(sample_dir, capsys):
    query_option = "question=SELECT count(DISTINCT season) AS years FROM player WHERE experience = 0"
    main(["report", "sql_over_player_view", sample_dir, "--set", query_option])
    assert "|   48|" in capsys.readouterr().out


def test_unknown_option_error_lists_valid_options(sample_dir):
    with pytest.raises(SystemExit, match="its options are .'size'."):
        main(["report", "season_leaders", sample_dir, "--set", "top=2"])


def test_reload_and_streaming_load_the_same_row_count(spark, tmp_path):
    files = {
        name.replace(".csv", "_a_v1.csv"): lines for name, lines in EXPORTS.items()
    }
    raw_dir = write_files(tmp_path / "raw", files)
    main(["reload", raw_dir, str(tmp_path / "mirror")])
    main(
        [
            "stream",
            "ingest_exports",
            raw_dir,
            str(tmp_path / "live"),
            "--files-per-batch",
            "2",
        ]
    )
    for target in ("mirror", "live"):
        assert spark.read.parquet(str(tmp_path / target / "typed")).count() == 12


def test_lists_reports_with_descriptions(capsys):
    main(["reports"])
    assert (
        "season_leaders            The most valuable records" in capsys.readouterr().out
    )


def test_handover_prints_every_column(spark, tmp_path, capsys):
    spark.sql(f"CREATE DATABASE handed_over LOCATION '{tmp_path / 'database'}'")
    main(["clean", write_files(tmp_path / "raw", EXPORTS), str(tmp_path / "staging")])
    main(["handover", str(tmp_path / "staging"), "handed_over", "--no-hive"])
    assert capsys.readouterr().out.count("|true ") == 93
