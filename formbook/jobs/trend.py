"""Job 3: aggregate the ``player`` table by age and by experience."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formbook.jobs.score import PLAYER_TABLE
from formbook.operators.careers import aggregate_curves, with_changes
from formbook.runtime import pin
from formbook.sources.catalog import (
    read_catalog_table,
    replace_catalog_table,
    with_row_id,
)

TREND_TABLES = {"age": "age_trend", "experience": "exp_trend"}

_TREND_METRICS = {
    "valueZ": "zTOT",
    "valueN": "nTOT",
    "deltaZ": "deltaZ",
    "deltaN": "deltaN",
}


def run_trend(spark: SparkSession, database: str = "default") -> None:
    """Overwrite the ``age_trend`` and ``exp_trend`` tables in a single pass over ``player``."""
    trends_df = pin(
        compute_value_trends(read_catalog_table(spark, database, PLAYER_TABLE))
    )
    for axis, table in TREND_TABLES.items():
        replace_catalog_table(
            trends_df.filter(col("axis") == axis).drop("axis"), database, table
        )


def compute_value_trends(player_df: DataFrame) -> DataFrame:
    """Compute statistics for ``zTOT``, ``nTOT`` and their deltas per ``axis`` and ``ageOrExp``.

    As in ``player``, undefined values are NaN: a player's first delta, any mean that includes it,
    and the standard deviation of a single row. The ``aging_curves`` report skips these values.
    """
    deltas_df = with_changes(
        with_row_id(
            player_df, "name", "experience", "year", "team", "age", "zTOT", "nTOT"
        ),
        entity=["name"],
        order=["experience", "year", "team", "zTOT", "nTOT"],
        row_id="row_id",
        changes={"deltaZ": "zTOT", "deltaN": "nTOT"},
    ).fillna(float("nan"), ["deltaZ", "deltaN"])
    return (
        aggregate_curves(deltas_df, list(TREND_TABLES), _TREND_METRICS)
        .fillna(float("nan"), [f"{metric}_stddev" for metric in _TREND_METRICS])
        .withColumnRenamed("axis_value", "ageOrExp")
    )


def read_trends(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return the union of both trend tables, with the source table name in the ``trend`` column."""
    age_df, experience_df = (
        read_catalog_table(spark, database, table).select(
            lit(table).alias("trend"), "*"
        )
        for table in TREND_TABLES.values()
    )
    return age_df.unionByName(experience_df)
