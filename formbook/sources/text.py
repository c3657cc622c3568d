"""Readers and writers for raw exports and the staging data between the clean and score jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
)

from formbook.basketball import DEFAULT_YEARS
from formbook.ingest import EXPORT_PREFIX
from formbook.sources.flat_csv import CSV_DIALECT
from formbook.sources.folders import Location
from formbook.sources.tables import file_stream


def read_exports(
    spark: SparkSession,
    raw_dir: str,
    years: Sequence[int] | None = DEFAULT_YEARS,
    prefix: str = EXPORT_PREFIX,
) -> DataFrame:
    """Read the exports for ``years`` as ``file_name`` and ``line`` in a single scan.

    Only matching files are opened, and years without a file are skipped. Raises
    ``FileNotFoundError`` if no file matches.
    """
    text_df = spark.read.text(raw_dir, pathGlobFilter=_export_glob(years, prefix))
    if not len(text_df._jdf.inputFiles()):
        raise FileNotFoundError(
            f"No export named {_export_glob(years, prefix)} in {raw_dir}"
        )
    return _select_file_lines(text_df)


def list_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List each export's ``file_name`` and ``modified`` time (microseconds, null for empty files).

    No file is opened. Scans skip empty files, so the names come from Spark's file index instead,
    without leaving the JVM.
    """
    reader = spark.read.option("pathGlobFilter", _export_glob(None, EXPORT_PREFIX))
    files_df = reader.format("binaryFile").load(raw_dir)
    jvm = spark._jvm
    paths = spark._jsparkSession.createDataset(
        jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toSeq(),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    file_name = _percent_decode(substring_index("value", "/", -1)).alias("file_name")
    mtimes_df = files_df.select(
        _decode_metadata_field("file_name"),
        unix_micros("modificationTime").alias("modified"),
    )
    return (
        DataFrame(paths.toDF(), spark)
        .select(file_name)
        .join(mtimes_df, "file_name", "left")
    )


def read_exports_since(
    spark: SparkSession, raw_dir: str, since_micros: int | None
) -> DataFrame:
    """Read ``file_name`` and ``line`` from exports modified at or after ``since_micros``.

    Returns no rows if ``since_micros`` is ``None``.
    """
    text_df = spark.read.text(raw_dir, pathGlobFilter=_export_glob(None, EXPORT_PREFIX))
    cutoff = timestamp_micros(lit(since_micros))
    return _select_file_lines(
        text_df.filter(col("_metadata.file_modification_time") >= cutoff)
    )


def watch_exports(
    spark: SparkSession,
    raw_dir: str,
    years: Sequence[int] | None = DEFAULT_YEARS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the exports for ``years`` as the files arrive."""
    glob = _export_glob(years, EXPORT_PREFIX)
    return _select_file_lines(
        file_stream(spark, files_per_batch).text(raw_dir, pathGlobFilter=glob)
    )


def write_staged(lines_df: DataFrame, staging_dir: str) -> None:
    """Overwrite the staging directory with headerless single-column CSV, partitioned by year.

    The writer adds only double quotes, so reading the files as text and stripping all quotes
    recovers exactly the fields that were written.
    """
    _year_partitioned_writer(lines_df).options(**CSV_DIALECT).csv(staging_dir)


def read_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read ``year`` and ``line`` written by :func:`write_staged`. Year filters prune partitions."""
    reader = spark.read.schema("line string, year int").options(**CSV_DIALECT)
    return reader.csv(staging_dir).select("year", "line")


def read_staged_text(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read ``file_path`` and ``line`` from all subdirectories, whichever tool wrote the files.

    Raises ``FileNotFoundError`` if an interrupted write left the directory empty or incomplete.
    """
    location = Location(spark, staging_dir)
    subdirs = location.subfolders()
    if not (location / "_SUCCESS").exists() and (
        not subdirs or (location / "_temporary").exists()
    ):
        raise FileNotFoundError(f"{staging_dir} holds no finished staging data")
    text_df = spark.read.text(subdirs, recursiveFileLookup=True)
    return text_df.select(
        _decode_metadata_field("file_path"), col("value").alias("line")
    )


def write_year_folders(lines_df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with the lines as plain text, partitioned by year."""
    _year_partitioned_writer(lines_df).text(output_dir)


def read_year_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``year`` and ``line`` written by :func:`write_year_folders`."""
    if not Location(spark, input_dir).subfolders():
        return spark.createDataFrame([], "year int, line string")
    text_df = spark.read.schema("value string, year int").text(input_dir)
    return text_df.select("year", col("value").alias("line"))


def _year_partitioned_writer(lines_df: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions by year and overwrites the whole output.

    No shuffle is needed: each export covers one year, so a task writes to few partitions.
    """
    writer = lines_df.select("year", "line").write.partitionBy("year")
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


def _export_glob(years: Sequence[int] | None, prefix: str) -> str:
    year_pattern = (
        "[0-9]" * 4 if years is None else "{" + ",".join(map(str, years)) + "}"
    )
    return f"{prefix}{year_pattern}*"


def _select_file_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _decode_metadata_field("file_name"), col("value").alias("line")
    )


def _decode_metadata_field(metadata_field: str) -> Column:
    return _percent_decode(col(f"_metadata.{metadata_field}")).alias(metadata_field)


def _percent_decode(path: Column) -> Column:
    """Decode a percent-encoded Spark file path, where ``+`` is a literal rather than a space."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
