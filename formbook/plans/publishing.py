"""Publish the scored archive to downstream consumers as a SQL view or flat CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from formbook.archive import compute_season_baseline
from formbook.basketball import N_COLUMNS, RECORD_FIELDS, Z_COLUMNS
from formbook.operators.careers import with_experience
from formbook.runtime import work_folder
from formbook.sources.catalog import query_view
from formbook.sources.flat_csv import read_flat_csv, write_flat_csv
from formbook.sources.tables import read_archive

EXPERIENCE_QUESTION = """
    SELECT record_id, name, season, age, first_age, age - first_age AS experience, z_total, n_total
    FROM player
"""


def sql_over_player_view(
    spark: SparkSession, data_dir: str, query: str = EXPERIENCE_QUESTION
) -> DataFrame:
    """Run a SQL query against the ``player`` view; the default returns each record's experience.

    The view contains every record with all its scores, with null ages filled with 0. It also
    includes ``first_age`` and ``experience``, so analysts avoid a self-join on the skewed name key.
    """
    records = read_archive(spark, data_dir)
    experience_df = with_experience(records.fillna(0, ["age"]), ["name"])
    return query_view(
        compute_season_baseline(records).with_scores(experience_df), "player", query
    )


def export_scores_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the scored archive losslessly as flat CSV and return the data read back from it."""
    records = read_archive(spark, data_dir)
    experience_df = with_experience(
        records.withColumn("years", zeroifnull("age")), ["name"], age="years"
    )
    columns = ["record_id", "experience", *RECORD_FIELDS]
    columns += [*Z_COLUMNS, "z_total", *N_COLUMNS, "n_total"]
    export_df = (
        compute_season_baseline(records).with_scores(experience_df).selectExpr(*columns)
    )
    target = target or work_folder(spark, "scores-csv")
    write_flat_csv(export_df, target)
    return read_flat_csv(spark, target, export_df.schema)
