"""Catalog tables and temporary views."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from formbook.runtime import pin
from formbook.sources.folders import Location

log = logging.getLogger(__name__)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read ``database.table`` from the catalog."""
    return spark.read.table(f"{database}.{table}")


def is_managed(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the table is managed, meaning that dropping it also deletes its files."""
    return spark.catalog.getTable(f"{database}.{table}").tableType == "MANAGED"


def replace_catalog_table(df: DataFrame, database: str, table: str) -> None:
    """Replace a table in an existing database with ``df``, saved as a managed Parquet table.

    The table is registered only after the write completes. Orphaned files at its location,
    e.g. from an interrupted run, are moved to a backup path for manual inspection.
    """
    spark = df.sparkSession
    location = Location(spark, spark.catalog.getDatabase(database).locationUri) / table
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    if location.exists():
        log.warning(
            "Files that no table owns were moved to %s", location.set_aside().path
        )
    df.write.format("parquet").saveAsTable(f"{database}.{table}")


def with_row_id(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add a surrogate key, ``row_id``, that is stable across evaluations.

    Parquet rows use a hash of their file path and row index. Other sources get generated IDs
    and are checkpointed to keep them stable.
    """
    try:
        row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
        return df.select(*columns, row_id.alias("row_id"))
    except AnalysisException:
        return pin(df.select(*columns, monotonically_increasing_id().alias("row_id")))


def query_view(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run the SQL ``query``."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query)
