"""Writing and rescoring avoid unnecessary scans while still detecting every affected season."""

import pytest

from formbook.jobs.merge import (
    open_archive,
    open_season_table,
    read_current_records,
    merge_and_rescore,
    build_score_rows,
    initialize_archive,
)
from formbook.plans.corrections import rescore_changed_seasons
from formbook.plans.corrections_sql import RESCORE_CHANGED_SEASONS_SQL
from formbook.sources.tables import read_archive, read_table
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_update_message, make_record, write_tables
from tests.traffic import collect_with_rows_read

RECORDS = [
    make_record(record_id, "Al", 2000 + record_id % 4) for record_id in range(400)
]


@pytest.fixture
def feed(spark, tmp_path_factory):
    """Return a factory that builds a feed batch from update messages."""

    def make_batch(*messages):
        feed_dir = write_tables(
            tmp_path_factory.mktemp("feed"), stat_updates=list(messages)
        )
        return read_table(spark, feed_dir, "stat_updates")

    return make_batch


def write_archive_and_scores(spark, base_dir, records):
    archive = open_archive(spark, f"{base_dir}/archive")
    scores = open_season_table(spark, f"{base_dir}/scores")
    initialize_archive(
        archive, read_archive(spark, write_tables(base_dir, player_seasons=records))
    )
    scores.create(build_score_rows(read_current_records(archive)))
    return archive, scores


def test_create_computes_rows_once_and_splits_only_large_partitions(
    spark, tmp_path, set_conf
):
    def create_and_read_table():
        table.create(df)
        return table.read()

    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    df = spark.range(0, 600_000, numPartitions=12).selectExpr(
        "id", "xxhash64(id) AS noise", "int(if(id % 50 < 4, id % 50, 2016)) AS season"
    )
    table = open_season_table(spark, str(tmp_path / "table"))
    stored, rows_read = collect_with_rows_read(
        spark, tmp_path / "log", create_and_read_table
    )
    assert (stored.num_rows, rows_read) == (600_000, 2 * 600_000)
    file_counts = [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("table/season=*")
    ]
    assert sorted(file_counts)[:-1] == [1] * 4 and max(file_counts) > 2


def test_rescoring_avoids_extra_scan_of_affected_seasons(spark, tmp_path):
    messages = [
        make_update_message(i, {**RECORDS[i], "pts": 99.0}, hour=1) for i in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path / "data", player_seasons=RECORDS, stat_updates=messages
    )
    scores, rows_read = collect_with_rows_read(
        spark, tmp_path / "log", lambda: rescore_changed_seasons(spark, data_dir)
    )
    assert_same_rows(scores, run_sql(RESCORE_CHANGED_SEASONS_SQL, data_dir))
    assert rows_read < 9.25 * len(RECORDS)


def test_stale_update_affects_only_current_season_of_record(spark, tmp_path, feed):
    archive, scores = write_archive_and_scores(spark, tmp_path, RECORDS)
    season_update = make_update_message(2, {**RECORDS[0], "season": 2001}, hour=2)
    stale_update = make_update_message(1, {**RECORDS[0], "season": 2002}, hour=1)
    assert merge_and_rescore(archive, scores, feed(season_update)) == {2000, 2001}
    assert merge_and_rescore(archive, scores, feed(stale_update)) == {2001}


def test_merge_handles_empty_batches_null_ids_and_duplicates(spark, tmp_path, feed):
    archive, scores = write_archive_and_scores(spark, tmp_path, RECORDS * 2)
    null_id_update = make_update_message(1, {**RECORDS[0], "record_id": None}, hour=1)
    unmatched_delete = make_update_message(
        2, make_record(999, "Bo", 2001), hour=1, delete=True
    )
    matched_delete = make_update_message(
        3, {**RECORDS[2], "season": 2003}, hour=1, delete=True
    )
    assert merge_and_rescore(archive, scores, feed()) == set()
    assert merge_and_rescore(
        archive, scores, feed(null_id_update, unmatched_delete, *[matched_delete] * 2)
    ) == {2002}
    assert sorted(
        map(tuple, scores.read().groupBy("season", "rescored").count().collect())
    ) == [
        (2000, False, 200),
        (2001, False, 200),
        (2002, True, 198),
        (2003, False, 200),
    ]
