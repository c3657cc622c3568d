"""Publish the result tables for analysts, with a column-level audit of their contents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline

from formbook.jobs.clean import DEFAULT_STAGING_DIR
from formbook.jobs.score import PLAYER_TABLE, run_score
from formbook.jobs.trend import TREND_TABLES, run_trend
from formbook.sources.catalog import is_managed, read_catalog_table

RESULT_TABLES = [PLAYER_TABLE, *TREND_TABLES.values()]


def publish_tables(
    spark: SparkSession,
    staging_dir: str = DEFAULT_STAGING_DIR,
    database: str = "default",
) -> DataFrame:
    """Rebuild the three result tables from the staging directory and return their audit."""
    run_score(spark, staging_dir, database, rejected_table=None)
    run_trend(spark, database)
    return audit_tables(spark, database)


def audit_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """Profile the result tables: one row per column with its type, NaN count, min and max.

    Tables are resolved by name in a new session, so the current session's temp views and settings
    can't shadow them. Each table is scanned once.
    """
    audit_session = spark.newSession()
    return reduce(
        DataFrame.union,
        (_audit_table(audit_session, database, table) for table in RESULT_TABLES),
    )


def _audit_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    df = read_catalog_table(spark, database, table)
    managed = is_managed(spark, database, table)

    def profile_column(position: int, name: str, dtype: str) -> Column:
        numeric_expr = "double(NULL)" if dtype == "string" else f"double(`{name}`)"
        return expr(
            f"""struct('{table}' AS table_name, '{name}' AS column_name, {position} AS position,
                '{dtype}' AS data_type, {managed} AS managed, count(*) AS row_count,
                count_if(isnan({numeric_expr})) AS nan_count,
                min(nanvl({numeric_expr}, NULL)) AS lowest, max(nanvl({numeric_expr}, NULL)) AS highest)"""
        )

    profiles = [
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
