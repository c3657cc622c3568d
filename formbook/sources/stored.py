"""Partitioned Parquet tables updated in place by overwriting only the affected partitions."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from formbook.operators.joins import Lookup
from formbook.runtime import (
    store_with_metrics,
    saved,
    shuffle_partitions,
    table_buckets,
)
from formbook.sources.folders import Location

BUCKET = "key_bucket"

# Table partitions that share a shuffle partition are split together, so too few shuffle
# partitions produce many small files.
_MIN_PARTITIONS = 200

# A leaf partition directory, identified by its partition column values.
Cell = tuple[int, ...]


def read_or_empty(table_dir: Location, schema: StructType | str) -> DataFrame:
    """Read the Parquet table in ``table_dir``, or return an empty DataFrame if it is missing."""
    paths = [table_dir.path] if table_dir.exists() else []
    return table_dir.spark.read.schema(schema).parquet(*paths)


def overwrite_partitions(
    df: DataFrame,
    table_dir: Location,
    split_by: Sequence[str],
    to_truncate: Iterable[Cell] = (),
) -> None:
    """Overwrite the partitions present in ``df`` and truncate those in ``to_truncate``.

    Not atomic: an interruption may leave partitions missing, so the caller must be able to retry.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_dir.path, mode="overwrite", partitionBy=list(split_by))
    for values in to_truncate:
        segments = [
            f"{column}={value}" for column, value in zip(split_by, values, strict=True)
        ]
        partition_dir = table_dir / "/".join(segments)
        if partition_dir.exists():
            saved(df.drop(*split_by).limit(0), partition_dir.path)


class StoredTable:
    """A single-writer Parquet table partitioned by one non-null integer column.

    With a ``key``, each partition is also hash-bucketed, so an update reads and rewrites only
    the buckets containing its keys. The bucket count is fixed when the table is created.

    Other tools can read the table as plain Parquet. Spark overwrites partitions one at a time, so
    an interruption could lose data. Each change is therefore staged first and recorded in a
    pending-commit marker; the next read or write completes any pending commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_by: str, key: Sequence[str] = ()
    ):
        self.split_by = split_by
        self.key = list(key)
        self._root = Location(spark, path)
        self._layout_note = self._root / "_schema.json"
        self._pending_note = self._root / "_pending.json"

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return _read_marker(self._layout_note) is not None

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, overwriting any existing data."""
        writer = self._clustered(df).write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._root.path, mode="overwrite", partitionBy=self._cell_columns
        )
        self.create_if_missing(df.schema)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            metadata = {**schema.jsonValue(), "buckets": self._buckets}
            self._layout_note.write_text(json.dumps(metadata))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. The result is valid until the next write."""
        df = self._stored().drop(BUCKET)
        return (
            df
            if partitions is None
            else df.filter(col(self.split_by).isin(*partitions))
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.split_by).distinct().collect()}

    def replace(self, partitions: Iterable[int], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions untouched.

        ``df`` may be derived from this table. Listed partitions that get no rows are truncated.
        """
        buckets = [range(self._buckets)] if self._buckets else []
        self._commit(set(product(partitions, *buckets)), df)

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace rows matching ``keys`` with ``df``. The key must include the partition column."""
        keys = Lookup(keys.select(self.key), self.key)
        partitions = self._cells_of(self._bucketed(keys.table))
        retained_df = keys.attach(
            self._stored().filter(self._within(partitions)).drop(BUCKET), "anti"
        )
        self._commit(partitions, retained_df.union(df.select(retained_df.columns)))

    def upsert(
        self,
        updates_df: DataFrame,
        keys_move: bool = False,
        resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Upsert ``updates_df`` by key and return whether it contained any rows.

        Keys must be unique and non-null. Set ``keys_move`` if an update can move a row to another
        partition; this costs a scan of the keys in its bucket. By default, updates overwrite
        existing rows. If given, ``resolve(matched_df, updates_df)`` returns the row to keep for
        each key, which must be in the partition of either the existing row or the update.
        """
        self.create_if_missing(updates_df.schema)
        with self._root.temporary_subfolder("_incoming") as staging_dir:
            store = partial(saved, path=(staging_dir / "rows").path)
            updates_df, partitions = self._staged(self._bucketed(updates_df), store)
            updates_df, target_df = updates_df.drop(BUCKET), self._stored()
            if keys_move:
                bucket_filter = col(BUCKET).isin(
                    {partition[-1] for partition in partitions}
                )
                candidates_df = (
                    target_df.filter(bucket_filter) if self._buckets else target_df
                )
                # Skip partitions that receive updates, since they are rewritten anyway.
                other_partitions_df = candidates_df.filter(
                    f"NOT {self._within(partitions)}"
                )
                partitions |= self._cells_of(
                    other_partitions_df.join(updates_df, self.key, "semi")
                )
            # Spark infers this filter for only one join; applying it to both allows shuffle reuse.
            key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in self.key)
            target_df = (
                target_df.filter(self._within(partitions))
                .filter(key_not_null)
                .drop(BUCKET)
            )
            matched_df, retained_df = (
                target_df.join(updates_df, self.key, how) for how in ("semi", "anti")
            )
            self._commit(
                partitions,
                retained_df.unionByName(
                    resolve(matched_df, updates_df) if resolve else updates_df
                ),
            )
        return bool(partitions)

    def _commit(self, partitions: set[Cell], df: DataFrame) -> None:
        """Stage ``df``, record the pending commit, then overwrite the given leaf partitions."""
        if not partitions:
            return
        self._finish_pending()
        with self._root.temporary_subfolder("_change") as staging_dir:
            df = self._clustered(df.selectExpr(*self._schema().names))
            _, staged_partitions = self._staged(
                df, partial(saved, path=(staging_dir / "rows").path)
            )
            commit = {
                "folder": staging_dir.name,
                "emptied": sorted(partitions - staged_partitions),
            }
            self._pending_note.write_text(json.dumps(commit))
            self._finish_pending()

    def _finish_pending(self) -> None:
        commit = _read_marker(self._pending_note)
        if commit is not None:
            staged = self._root / commit["folder"] / "rows"
            df = self._bucketed(
                staged.spark.read.schema(self._schema()).parquet(staged.path)
            )
            overwrite_partitions(df, self._root, self._cell_columns, commit["emptied"])
            self._pending_note.write_text("")

    def _stored(self) -> DataFrame:
        self._finish_pending()
        schema = (
            self._schema().add(BUCKET, "integer") if self._buckets else self._schema()
        )
        return read_or_empty(self._root, schema).selectExpr(*schema.names)

    def _staged(self, df: DataFrame, store: Callable) -> tuple[DataFrame, set[Cell]]:
        partitions_expr = f"collect_set(struct({', '.join(self._cell_columns)}))"
        staged_df, metrics = store_with_metrics(df, store, cells=partitions_expr)
        return staged_df, set(map(tuple, metrics["cells"]))

    def _cells_of(self, df: DataFrame) -> set[Cell]:
        return set(map(tuple, df.select(self._cell_columns).distinct().collect()))

    @cached_property
    def _buckets(self) -> int:
        """Number of buckets per partition, or 0 for an unbucketed table."""
        if self.exists():
            return _read_marker(self._layout_note).get("buckets", 0)
        return table_buckets(self._root.spark) if self.key else 0

    @property
    def _cell_columns(self) -> list[str]:
        return [self.split_by, BUCKET] if self._buckets else [self.split_by]

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, hashing keys as strings so int and bigint keys hash the same."""
        if not self._buckets:
            return df
        key_hash = xxhash64(*(col(column).cast("string") for column in self.key))
        return df.withColumn(BUCKET, pmod(key_hash, self._buckets).cast("int"))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by leaf partition, splitting large partitions and coalescing small ones.

        Adaptive query execution sizes the tasks from shuffle statistics. Range partitioning
        would need a sampling pass, which computes the input twice.
        """
        num_partitions = max(shuffle_partitions(df.sparkSession), _MIN_PARTITIONS)
        return self._bucketed(df).hint("rebalance", num_partitions, *self._cell_columns)

    def _within(self, partitions: Iterable[Cell]) -> str:
        """Build a predicate on partition columns only, to enable partition pruning."""
        in_list = (
            ", ".join(f"'{'/'.join(map(str, values))}'" for values in partitions)
            or "NULL"
        )
        return f"concat_ws('/', {', '.join(self._cell_columns)}) IN ({in_list})"

    def _schema(self) -> StructType:
        metadata = _read_marker(self._layout_note)
        if metadata is None:
            raise FileNotFoundError(f"No table has been created at {self._root.path}")
        return StructType.fromJson(metadata)


def _read_marker(marker: Location) -> dict | None:
    """Parse a JSON marker file. Return None if it is uncommitted (missing, empty or truncated)."""
    if not marker.exists():
        return None
    try:
        return json.loads(marker.read_text())
    except json.JSONDecodeError:
        return None
