"""Keep the archive and scores tables in sync with the change feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from formbook.archive import with_scores
from formbook.feed import (
    records_to_versions,
    updates_to_versions,
    merge_versions,
    get_latest_versions,
)
from formbook.sources.stored import StoredTable


def open_season_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path``, which is updated by overwriting whole season partitions."""
    return StoredTable(spark, path, split_by="season")


def open_archive(spark: SparkSession, path: str) -> StoredTable:
    """Open the archive at ``path``, partitioned by season and upserted by ``record_id``."""
    return StoredTable(spark, path, split_by="season", key=["record_id"])


def initialize_archive(archive: StoredTable, records: DataFrame) -> None:
    """Create the archive table from typed records."""
    archive.create(records_to_versions(records))


def read_current_records(
    archive: StoredTable, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Read the non-deleted records, each with the ``update_id`` that last modified it."""
    return archive.read(seasons).filter("NOT is_delete").drop("issued_at", "is_delete")


def merge_updates(archive: StoredTable, updates: DataFrame) -> set[int]:
    """Upsert a batch of updates, rewriting only the buckets that its records leave or enter.

    Each stored row tracks the update that produced it, and deleted records remain as tombstones
    marked ``is_delete``, so batches can arrive out of order or be replayed. Returns the seasons
    that now contain a non-deleted record from the batch, as observed during the write.
    """
    observation = Observation()
    seasons_expr = "collect_set(if(record_id IS NOT NULL AND NOT is_delete, season, NULL)) AS seasons"

    def resolve_conflicts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return merge_versions(existing, incoming).observe(
            observation, expr(seasons_expr)
        )

    latest_versions = get_latest_versions(updates_to_versions(updates))
    has_changed = archive.upsert(
        latest_versions, keys_move=True, resolve=resolve_conflicts
    )
    return set(observation.get["seasons"]) if has_changed else set()


def build_score_rows(records: DataFrame, rescored: bool = False) -> DataFrame:
    """Build the scores table rows for ``records``, which must contain complete seasons."""
    columns = ["record_id", "name", "season", "age", "team", "z_total", "n_total"]
    return with_scores(records).select(*columns, lit(rescored).alias("rescored"))


def merge_and_rescore(
    archive: StoredTable, scores: StoredTable, updates: DataFrame
) -> set[int]:
    """Upsert a batch of updates, then rescore and return the affected seasons.

    A single changed record shifts its season's means, so each affected season is fully rescored.
    Seasons that records have left are looked up in the scores table, which still has them if the
    job is interrupted between the two steps. Only seasons not yet known to be affected are scanned.
    """
    affected_seasons = merge_updates(archive, updates)
    other_season_scores = scores.read().filter(~col("season").isin(affected_seasons))
    updated_ids = updates.select("record_id").distinct()
    affected_seasons |= scores.partitions_of(
        other_season_scores.join(updated_ids, "record_id", "semi")
    )
    scores.replace(
        affected_seasons,
        build_score_rows(
            read_current_records(archive, affected_seasons), rescored=True
        ),
    )
    return affected_seasons
