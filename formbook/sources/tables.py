"""Schemas and readers for input tables, stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from formbook.basketball import BOX_SCORE

_PLAYING_TIME = "name string, season int, age int, pos string, team string, gp int, gs int, mp double"
_BOX_SCORE = ", ".join(f"{stat} double" for stat in BOX_SCORE)

SCHEMAS = {
    "season_lines": "file_name string, line_no bigint, line string",
    "staged_lines": "file_path string, line_no bigint, line string",
    "player_seasons": f"record_id bigint, {_PLAYING_TIME}, {_BOX_SCORE}",
    "stat_updates": (
        "update_id bigint, record_id bigint, is_delete boolean, issued_at timestamp, "
        f"received_at timestamp, {_PLAYING_TIME}, raw_stats struct<{_BOX_SCORE}>"
    ),
    "teams": "team string, league string, first_season int, last_season int, former_team string",
    "score_profiles": "profile string, category string, weight double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed archive, with one row per loaded player-season record."""
    return read_table(spark, data_dir, "player_seasons")


def watch_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``name`` from Parquet files as they arrive in ``source_dir``."""
    return file_stream(spark, files_per_batch).schema(SCHEMAS[name]).parquet(source_dir)


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a stream reader that also picks up files older than the default ``maxFileAge``."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
