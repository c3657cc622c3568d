"""Incrementally sync a typed table with exports that are downloaded repeatedly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg
from pyspark.sql.types import StructType

from formbook.ingest import (
    DOWNLOAD_ORDER,
    EXPORT_KEY,
    QUARANTINE_SCHEMA,
    TYPED_SCHEMA,
    parse_download_names,
    clean_exports,
    parse_lines,
)
from formbook.operators.joins import Lookup
from formbook.operators.ordering import get_last_rows
from formbook.runtime import checkpointed, pin, release_checkpoints
from formbook.sources.folders import Location
from formbook.sources.stored import StoredTable, read_or_empty
from formbook.sources.text import list_exports, read_exports_since


class ExportMirror:
    """Stores the latest download of each export, using three tables in one directory.

    ``typed`` and ``quarantine`` are partitioned by year and bucketed by source, so a new download
    rewrites only its own bucket. ``downloads`` tracks every download seen so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._typed = self._table("typed", TYPED_SCHEMA)
        self._quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def reload(self, raw_dir: str) -> None:
        """Load the downloads in ``raw_dir`` that are newer than the stored versions.

        Files older than every pending download are not opened. Downloads are marked as seen in the
        final step, so a retry after a failure overwrites the same exports without duplicating rows.
        """
        seen_df = self.downloads()
        listed_df = parse_download_names(list_exports(self.spark, raw_dir))
        new_df = checkpointed(listed_df.join(seen_df, "file_name", "anti"))
        latest_df = get_last_rows(
            seen_df.unionByName(new_df.drop("modified")), EXPORT_KEY, DOWNLOAD_ORDER
        )
        pending = Lookup(new_df.join(latest_df, "file_name", "semi"), ["file_name"])

        raw_df = read_exports_since(
            self.spark, raw_dir, pending.table.agg(F.min("modified")).first()[0]
        )
        parsed_df = pin(
            parse_lines(clean_exports(pending.attach(raw_df, "inner"), years=None))
        )
        for table, null_check in (
            (self._typed, "IS NULL"),
            (self._quarantine, "IS NOT NULL"),
        ):
            table.replace_keys(pending.table, parsed_df.filter(f"reason {null_check}"))
        release_checkpoints(parsed_df)
        self._note_as_seen(new_df.drop("modified"))

    def typed(self) -> DataFrame:
        """Return the accepted rows."""
        return self._typed.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return self._quarantine.read()

    def downloads(self) -> DataFrame:
        """Return every download seen so far, including superseded ones."""
        schema = "file_name string, year int, source string, number int"
        return read_or_empty(self.folder / "downloads", schema)

    def summary(self) -> DataFrame:
        """Return each export's download count, latest file, row counts and average points."""
        count = F.count("*")
        latest_df = get_last_rows(
            self.downloads(), EXPORT_KEY, DOWNLOAD_ORDER, count.alias("downloads")
        )
        mean_points = avg("pts").alias("pts_avg")
        accepted_df = (
            self.typed().groupBy(EXPORT_KEY).agg(count.alias("accepted"), mean_points)
        )
        rejected_df = self.quarantine().groupBy(EXPORT_KEY).agg(count.alias("rejected"))
        return (
            latest_df.join(accepted_df, EXPORT_KEY, "left")
            .join(rejected_df, EXPORT_KEY, "left")
            .fillna(0, ["accepted", "rejected"])
            .select(
                *EXPORT_KEY, "downloads", "file_name", "accepted", "rejected", "pts_avg"
            )
        )

    def _table(self, name: str, schema: str) -> StoredTable:
        table = StoredTable(
            self.spark, (self.folder / name).path, split_by="year", key=EXPORT_KEY
        )
        table.create_if_missing(StructType.fromDDL(f"{schema}, source string"))
        return table

    def _note_as_seen(self, downloads_df: DataFrame) -> None:
        if not downloads_df.isEmpty():
            downloads_df.write.parquet((self.folder / "downloads").path, mode="append")
