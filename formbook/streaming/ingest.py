"""Streaming jobs for text ingestion and season baselines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_distinct, lit

from formbook.archive import compute_season_stats
from formbook.ingest import (
    QUARANTINE_SCHEMA,
    TYPED_FIELDS,
    TYPED_SCHEMA,
    get_valid_rows,
    clean_exports,
    with_typed_fields,
    with_rejection_reason,
)
from formbook.sources.folders import Location
from formbook.sources.stored import overwrite_partitions, read_or_empty
from formbook.streaming.base import StreamJob


class ExportIngest(StreamJob):
    """Clean, validate and store export files as they arrive. Consumes ``file_name, line`` rows.

    Accepted rows are appended to the ``typed`` table and rejected lines to ``quarantine``. Both are
    partitioned by batch, so a replayed batch overwrites its previous output.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_rejection_reason(clean_exports(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.withColumn("batch", lit(batch_id)).persist()
        try:
            typed_df = with_typed_fields(lines_df.filter("reason IS NULL"))
            typed_df = typed_df.selectExpr(*TYPED_FIELDS, "file_name", "batch")
            rejected_df = lines_df.filter("reason IS NOT NULL")
            overwrite_partitions(typed_df, self._table("typed"), ["year", "batch"])
            overwrite_partitions(rejected_df, self._table("quarantine"), ["batch"])
        finally:
            lines_df.unpersist()

    def typed(self) -> DataFrame:
        """Return the accepted rows."""
        return read_or_empty(self._table("typed"), TYPED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return read_or_empty(self._table("quarantine"), QUARANTINE_SCHEMA)

    def result(self) -> DataFrame:
        """Return file, line and player counts and mean points for each year."""
        return (
            self.typed()
            .unionByName(self.quarantine(), allowMissingColumns=True)
            .groupBy("year")
            .agg(
                count_distinct("file_name").alias("files"),
                count("name").alias("accepted"),
                count("reason").alias("rejected"),
                count_distinct("name").alias("players"),
                avg("pts").alias("pts_avg"),
            )
        )

    def _table(self, name: str) -> Location:
        return Location(self.spark, self.target) / name


class SeasonMoments(StreamJob):
    """Maintain each season's scoring baseline from staged ``line`` rows, skipping invalid ones.

    The state store holds one row of running moments per year, and each batch writes all of them.
    """

    output_mode = "complete"

    def settings(self) -> dict[str, str]:
        # Each state partition is committed in every batch, and there are only a few dozen years.
        return {"spark.sql.shuffle.partitions": "4"}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_season_stats(get_valid_rows(stream_df), season="year")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{self.target}/baselines", mode="overwrite")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/baselines")
