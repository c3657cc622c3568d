"""Tests for incremental updates, idempotency and crash recovery of stored tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, size, unix_seconds

from formbook.archive import build_career_rows, with_scores
from formbook.jobs.append import append_season, initialize_history
from formbook.jobs.merge import (
    open_archive,
    open_season_table,
    read_current_records,
    merge_and_rescore,
    merge_updates,
    build_score_rows,
    initialize_archive,
)
from formbook.jobs.reload import ExportMirror
from formbook.plans.corrections_sql import (
    MERGE_STAT_UPDATES_SQL,
    RESCORE_CHANGED_SEASONS_SQL,
)
from formbook.plans.quality import stat_consistency_checks
from formbook.runtime import TABLE_BUCKETS
from formbook.sources.tables import read_archive, read_table
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    HEADER,
    export_line,
    make_update_message,
    make_record,
    write_files,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


@pytest.mark.parametrize("buckets", ["0", "1"])
def test_interrupted_upsert_is_completed_on_next_access(
    spark, tmp_path, monkeypatch, set_conf, buckets
):
    def make_df(*rows):
        return spark.createDataFrame(
            list(rows), "record_id int, season int, pts double"
        )

    def truncate_partition_and_crash(*_):
        for bucket in (tmp_path / "season=1").iterdir():
            make_df().drop("season").write.parquet(str(bucket), mode="overwrite")
        raise SimulatedCrash

    set_conf(TABLE_BUCKETS, buckets)
    original = make_df((1, 1, 0.0), (2, 1, 0.0), (3, 2, 0.0), (4, 3, 0.0))
    open_archive(spark, str(tmp_path)).create(original)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            "formbook.sources.stored.overwrite_partitions", truncate_partition_and_crash
        )
        open_archive(spark, str(tmp_path)).upsert(make_df((3, 1, 9.0)), keys_move=True)

    expected = make_df((1, 1, 0.0), (2, 1, 0.0), (3, 1, 9.0), (4, 3, 0.0))
    assert_same_rows(open_archive(spark, str(tmp_path)).read(), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(expected.columns), expected
    )


def test_single_update_rewrites_only_the_affected_bucket(spark, tmp_path, set_conf):
    records = [make_record(i, "Al", 2016) for i in range(200)]
    feed = [make_update_message(1, {**records[7], "pts": 99.0}, hour=1)]
    data_dir = write_tables(
        tmp_path / "data", player_seasons=records, stat_updates=feed
    )
    archive = open_archive(spark, str(tmp_path / "archive"))
    set_conf(TABLE_BUCKETS, "16")
    initialize_archive(archive, read_archive(spark, data_dir))
    files_before = list_data_files(tmp_path / "archive")

    set_conf(TABLE_BUCKETS, "3")
    merge_updates(archive, read_table(spark, data_dir, "stat_updates"))
    assert (
        len(files_before),
        len(files_before - list_data_files(tmp_path / "archive")),
    ) == (16, 1)
    assert_same_rows(
        read_current_records(archive), run_sql(MERGE_STAT_UPDATES_SQL, data_dir)
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, tmp_path, awkward_dir):
    archive = open_archive(spark, str(tmp_path))
    initialize_archive(archive, read_archive(spark, awkward_dir))
    updates = read_table(spark, awkward_dir, "stat_updates")
    is_recent = unix_seconds("issued_at") > 1454900000
    for batch_filter in (is_recent, ~is_recent, col("update_id") % 2 == 0, lit(False)):
        merge_updates(archive, updates.filter(batch_filter))
    assert_same_rows(
        read_current_records(archive), run_sql(MERGE_STAT_UPDATES_SQL, awkward_dir)
    )


def test_rescoring_rewrites_only_affected_seasons_after_an_interrupted_run(
    spark, tmp_path
):
    seasons = [2000] * 3 + [2001] * 3 + [2002] * 3 + [2003]
    records = [make_record(i, "Al", season) for i, season in enumerate(seasons)]
    feed = [
        make_update_message(1, {**records[0], "season": 2002}, hour=1),
        make_update_message(2, {**records[9], "season": 2001}, hour=1, delete=True),
    ]
    data_dir = write_tables(
        tmp_path / "data", player_seasons=records, stat_updates=feed
    )
    archive = open_archive(spark, f"{tmp_path}/all")
    scores = open_season_table(spark, f"{tmp_path}/scores")
    initialize_archive(archive, read_archive(spark, data_dir))
    scores.create(build_score_rows(read_current_records(archive)))
    unaffected_files = list_data_files(tmp_path / "scores/season=2001")

    updates = read_table(spark, data_dir, "stat_updates")
    merge_updates(archive, updates)
    assert merge_and_rescore(archive, scores, updates) == {2000, 2002, 2003}
    merge_and_rescore(archive, scores, updates)

    assert list_data_files(tmp_path / "scores/season=2001") == unaffected_files
    expected = run_sql(RESCORE_CHANGED_SEASONS_SQL, data_dir)
    assert_same_rows(scores.read().drop("age", "team"), expected)


def test_append_matches_full_rebuild_even_after_redelivery(
    spark, tmp_path, awkward_dir
):
    records = read_archive(spark, awkward_dir)
    scores, careers = (
        open_season_table(spark, str(tmp_path / name)) for name in ("scores", "careers")
    )
    initialize_history(scores, careers, records.filter("season < 2004"))
    append_season(scores, careers, records.filter("season = 2004"))
    assert_same_rows(careers.read(), build_career_rows(with_scores(records)))

    files_before = list_data_files(tmp_path / "careers")
    assert append_season(scores, careers, records.filter("season = 2004")).isEmpty()
    assert list_data_files(tmp_path / "careers") == files_before

    corrected = records.filter("season < 2004 OR record_id % 3 = 0")
    append_season(scores, careers, corrected.filter("season = 2004"))
    assert_same_rows(careers.read(), build_career_rows(with_scores(corrected)))


def test_reload_keeps_only_the_latest_version_of_each_export(
    spark, tmp_path, monkeypatch
):
    def make_export_lines(*names):
        return [
            HEADER,
            *(export_line(make_record(1, name, 1999, pts=4.0)) for name in names),
        ]

    def reload(batch_name, files):
        mirror = ExportMirror(spark, str(tmp_path / "mirror"))
        mirror.reload(write_files(tmp_path / batch_name, files))
        return mirror

    def crash(*_):
        raise SimulatedCrash

    malformed_export = [*make_export_lines("Old"), "bad"]
    reload(
        "first",
        {
            "season_1999_a_v2.csv": malformed_export,
            "season_1999_b_v1.csv": make_export_lines("B"),
        },
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ExportMirror, "_note_as_seen", crash)
        reload("second", {"season_1999_a_v10.csv": make_export_lines("New", "New")})
    reload("second", {})
    mirror = reload("third", {"season_1999_a_v3.csv": make_export_lines("Late")})

    assert sorted(row.name for row in mirror.typed().collect()) == ["B", "New", "New"]
    assert sorted(map(tuple, mirror.summary().collect())) == [
        (1999, "a", 3, "season_1999_a_v10.csv", 2, 0, 4.0),
        (1999, "b", 1, "season_1999_b_v1.csv", 1, 0, 4.0),
    ]


def test_empty_export_replaces_only_its_own_previous_version(spark, tmp_path, set_conf):
    set_conf(TABLE_BUCKETS, "1")
    mirror = ExportMirror(spark, str(tmp_path / "mirror"))
    lines = [export_line(make_record(1, "Al", 1999, pts=4.0)), "bad"]
    first_batch = {"season_1999_a_v1.csv": lines, "season_1999_b_v1.csv": lines}
    for batch in (first_batch, {"season_1999_a_v2.csv": []}, {}):
        mirror.reload(write_files(tmp_path / "raw +%", batch))
    assert sorted(map(tuple, mirror.summary().collect())) == [
        (1999, "a", 2, "season_1999_a_v2.csv", 0, 0, None),
        (1999, "b", 1, "season_1999_b_v1.csv", 1, 1, 4.0),
    ]


def test_every_record_is_accepted_or_quarantined_exactly_once(
    spark, tmp_path, sample_dir
):
    stat_consistency_checks(spark, sample_dir, target=str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / t)) for t in ("checked", "quarantine")
    )
    assert_same_rows(
        valid_df.union(quarantined_df.drop("broken_rules")),
        read_archive(spark, sample_dir),
    )
    assert quarantined_df.filter(size("broken_rules") == 0).isEmpty()
