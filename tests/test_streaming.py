"""Test each streaming job with out-of-order input and one failure before a batch is committed."""

import shutil
import statistics
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from formbook.plans.scores import score_seasons
from formbook.sources.tables import read_archive, watch_table
from formbook.sources.text import watch_exports
from formbook.streaming.careers import CareerState
from formbook.streaming.ingest import ExportIngest, SeasonMoments
from formbook.streaming.updates import (
    FeedActivity,
    LatestStats,
    ScoredUpdates,
    SeasonLeaders,
)
from tests.made_up import (
    HEADER,
    export_line,
    make_update_message,
    make_record,
    write_files,
    write_tables,
)


@pytest.fixture
def target(tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    return str(tmp_path / "target")


def process_available_batches(job, stream_df, stop_once: bool = False) -> None:
    if stop_once:
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.start(stream_df).awaitTermination()
        job.store = original_store
    job.start(stream_df).awaitTermination()


def run_with_replayed_batch(
    job, table_name: str, first_batch: list[dict], second_batch: list[dict]
):
    """Run the job on two batches, replaying the second after a simulated post-write failure."""
    base_dir = Path(job.target).parent
    (base_dir / "landing").mkdir()
    for batch_index, rows in enumerate([first_batch, second_batch]):
        write_tables(base_dir / str(batch_index), **{table_name: rows})
        for part_file in (
            base_dir / str(batch_index) / f"{table_name}.parquet"
        ).iterdir():
            shutil.copy(
                part_file, base_dir / "landing" / f"{batch_index}-{part_file.name}"
            )
        process_available_batches(
            job,
            watch_table(job.spark, str(base_dir / "landing"), table_name),
            stop_once=batch_index == 1,
        )
    return job.result()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*columns or ["*"]).collect()))


def test_exports_are_ingested_exactly_once(spark, tmp_path, target):
    def make_line(name, pts):
        return export_line(make_record(1, name, 0, pts=pts))

    job = ExportIngest(spark, target)
    first_batch = {
        "season_1990_a": [HEADER, make_line("Al", 1.0), "bad"],
        "season_1970_a": [make_line("No", 9.0)],
    }
    raw_dir = write_files(tmp_path / "raw", first_batch)
    process_available_batches(job, watch_exports(spark, raw_dir))
    second_batch = {
        "season_1990_b": [make_line("Al*", 2.0), make_line("Bo", 6.0)],
        "season_1991 c": ["bad"],
    }
    process_available_batches(
        job,
        watch_exports(spark, write_files(tmp_path / "raw", second_batch)),
        stop_once=True,
    )
    assert collect_sorted_tuples(job.result()) == [
        (1990, 2, 3, 1, 2, 3.0),
        (1991, 1, 0, 1, 0, None),
    ]
    assert collect_sorted_tuples(job.quarantine(), "file_name") == [
        ("season_1990_a",),
        ("season_1991 c",),
    ]


def test_incremental_moments_match_single_pass(spark, target):
    def make_staged_lines(year, *points):
        return [
            {"line": f"{year},{export_line(make_record(1, 'Al', 0, pts=pts))}"}
            for pts in points
        ]

    first_batch = make_staged_lines(1990, 1.0, 2.0) + [{"line": "bad"}]
    second_batch = make_staged_lines(1990, 9.0) + make_staged_lines(1991, 5.0)
    result_df = run_with_replayed_batch(
        SeasonMoments(spark, target), "staged_lines", first_batch, second_batch
    )
    assert collect_sorted_tuples(
        result_df, "year", "row_count", "pts_avg", "pts_sd", "ast_sd"
    ) == [
        (1990, 3, 4.0, pytest.approx(statistics.stdev([1, 2, 9])), 0.0),
        (1991, 1, 5.0, None, None),
    ]


def test_stale_update_does_not_overwrite_newer_update(spark, target):
    al = make_record(1, "Al", 2016)
    bo = make_record(2, "Bo", 2016)
    first_batch = [
        make_update_message(5, al, hour=9, delete=True),
        make_update_message(6, bo, hour=3),
    ]
    second_batch = [
        make_update_message(7, al, hour=2),
        make_update_message(8, {**bo, "season": 2015}, hour=3),
        first_batch[1],
    ]
    result_df = run_with_replayed_batch(
        LatestStats(spark, target), "stat_updates", first_batch, second_batch
    )
    elapsed_hours_expr = "timestampdiff(HOUR, first_issued_at, issued_at)"
    assert collect_sorted_tuples(
        result_df, "record_id", "update_id", "is_delete", "season", elapsed_hours_expr
    ) == [
        (1, 5, True, 2016, 7),
        (2, 8, False, 2015, 0),
    ]


def test_leaders_are_reranked_after_decrease_delete_or_season_change(spark, target):
    players = [make_record(i, f"P{i}", 2016, pts=30.0 - i) for i in range(5)]
    players.append(make_record(5, "Only", 2014, pts=1.0))
    first_batch = [
        make_update_message(i, player, hour=1) for i, player in enumerate(players)
    ]
    second_batch = [
        make_update_message(10, {**players[0], "pts": 2.0}, hour=2),
        make_update_message(11, players[1], hour=2, delete=True),
        make_update_message(12, {**players[5], "season": 2015}, hour=2),
        make_update_message(13, {**players[4], "pts": 99.0}, hour=0),
    ]
    result_df = run_with_replayed_batch(
        SeasonLeaders(spark, target, size=2), "stat_updates", first_batch, second_batch
    )
    expected = [(2015, 1, "Only"), (2016, 1, "P2"), (2016, 2, "P3")]
    assert collect_sorted_tuples(result_df, "season", "place", "name") == expected


def test_each_message_is_scored_once_against_the_archive(
    spark, tmp_path, target, either_size
):
    records = [
        make_record(record_id, "Al", 2000 + 5 * (record_id % 2))
        for record_id in range(8)
    ]
    data_dir = write_tables(tmp_path / "data", player_seasons=records)
    first_batch = [
        make_update_message(1, {**records[0], "season": 2004}, 1),
        make_update_message(2, records[1], 1, delete=True),
    ]
    second_batch = [
        first_batch[0],
        make_update_message(3, {**records[1], "season": 1999}, 1),
    ]
    job = ScoredUpdates(spark, target, read_archive(spark, data_dir))
    result_df = run_with_replayed_batch(job, "stat_updates", first_batch, second_batch)
    expected_scores = score_seasons(spark, data_dir).filter("record_id = 0").first()
    assert collect_sorted_tuples(
        result_df, "update_id", "baseline_season", "z_total", "n_total"
    ) == [
        pytest.approx((1, 2000, expected_scores.z_total, expected_scores.n_total)),
        (3, None, None, None),
    ]


def test_late_message_updates_daily_aggregate(spark, target):
    al = make_record(1, "Al", 2016)
    first_batch = [
        make_update_message(2, al, hour=23, delay=1),
        make_update_message(4, al, hour=24 * 40, delay=-2),
    ]
    second_batch = [
        first_batch[0],
        make_update_message(1, al, hour=0, delay=1, delete=True),
    ]
    assert collect_sorted_tuples(
        run_with_replayed_batch(
            FeedActivity(spark, target), "stat_updates", first_batch, second_batch
        )
    ) == [
        (date(2016, 1, 1), 2016, 2, 1, 1, 3600.000001),
        (date(2016, 2, 10), 2016, 1, 0, 0, -7200.0),
    ]


def test_late_arriving_earlier_season_updates_experience(spark, target):
    first_batch = [
        make_record(1, "Al", 2005, age=25, pts=10.0),
        make_record(5, "Al", 2003, age=23, pts=None),
        make_record(6, "Bo", 1990, age=None),
        make_record(7, "Cy", 2000, age=20, pts=1.0),
    ]
    second_batch = [
        make_record(2, "Al", 2000, age=20),
        make_record(3, "Al", 2003, age=23, pts=7.0),
        make_record(8, "Cy", 2001, age=21, pts=3.0),
    ]
    assert collect_sorted_tuples(
        run_with_replayed_batch(
            CareerState(spark, target), "player_seasons", first_batch, second_batch
        )
    ) == [
        ("Al", 4, 20, 2005, 5, 2003, 10.0),
        ("Bo", 1, 0, 1990, 0, None, None),
        ("Cy", 2, 20, 2001, 1, 2000, 2.0),
    ]
