"""Run the clean, score and trend jobs in sequence, from raw export files to catalog tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from formbook.basketball import DEFAULT_YEARS
from formbook.ingest import EXPORT_PREFIX
from formbook.jobs.clean import DEFAULT_RAW_DIR, DEFAULT_STAGING_DIR, run_clean
from formbook.jobs.score import run_score
from formbook.jobs.trend import run_trend


def run_rebuild(
    spark: SparkSession,
    raw_dir: str = DEFAULT_RAW_DIR,
    staging_dir: str = DEFAULT_STAGING_DIR,
    database: str = "default",
    years: Sequence[int] | None = DEFAULT_YEARS,
    prefix: str = EXPORT_PREFIX,
) -> None:
    """Rebuild the staging directory and the ``player``, ``age_trend`` and ``exp_trend`` tables.

    Each job reads the previous job's output, and a failure stops the downstream jobs. A rerun
    starts again from the raw files, so partial output is never treated as complete.
    """
    run_clean(spark, raw_dir, staging_dir, years, prefix)
    run_score(spark, staging_dir, database)
    run_trend(spark, database)
