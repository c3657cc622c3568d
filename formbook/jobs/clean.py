"""Job 1: clean raw per-season export files into a staging directory partitioned by year."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from formbook.basketball import DEFAULT_YEARS
from formbook.ingest import EXPORT_PREFIX, clean_exports
from formbook.sources.text import read_exports, write_staged

DEFAULT_RAW_DIR = "data/raw"
DEFAULT_STAGING_DIR = "data/staging"


def run_clean(
    spark: SparkSession,
    raw_dir: str = DEFAULT_RAW_DIR,
    staging_dir: str = DEFAULT_STAGING_DIR,
    years: Sequence[int] | None = DEFAULT_YEARS,
    prefix: str = EXPORT_PREFIX,
) -> None:
    """Overwrite ``staging_dir`` with the cleaned data lines of files matching ``<prefix><year>*``.

    Years without a file are skipped. If no files match, the job fails before modifying the staging
    directory, so a mistyped path can't delete the last successful load.
    """
    lines = read_exports(spark, raw_dir, years, prefix)
    write_staged(clean_exports(lines, years, prefix), staging_dir)
