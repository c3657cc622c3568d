"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from formbook.operators.screens import KeyBloomFilter
from formbook.runtime import (
    broadcast_bytes,
    checkpointed,
    max_slices,
    store_with_metrics,
    min_slice_rows,
    pin,
    shuffle_partitions,
)

# Sampled rows per slice of a key; enough to estimate its size to within about 20%.
SAMPLES_PER_SLICE = 32


class Lookup:
    """A lookup table with one or a few rows per key, checkpointed and sized once for repeated joins.

    If its measured size is within the broadcast threshold, it is broadcast and the other side isn't
    shuffled. Otherwise it uses a sort-merge join with hot keys salted. Joins are null-safe: null
    keys match each other, as in ``groupBy``.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.on = list(on)
        row_bytes = " + ".join(
            _size_in_bytes_sql(f"`{f.name}`", f.dataType) for f in table.schema
        )
        self.table, metrics = store_with_metrics(
            table,
            checkpointed,
            n_rows="count(*)",
            size=f"coalesce(sum(16L + {row_bytes}), 0)",
            null_keys=f"count_if({' OR '.join(f'`{key}` IS NULL' for key in on)})",
        )
        self.n_rows = metrics["n_rows"]
        self.is_empty = self.n_rows == 0
        self.is_small = metrics["size"] <= broadcast_bytes(table.sparkSession)
        self.has_null_keys = metrics["null_keys"] > 0

    def attach(
        self, rows: DataFrame, how: str = "left", reread: bool = False
    ) -> DataFrame:
        """Join the lookup table to ``rows``; ``how`` is left, inner, semi or anti.

        Set ``reread`` if the result will be read several times. This materialises the result of a
        shuffle join only, since a broadcast join is cheaper to recompute than to store.
        """
        joined_df = KeyedRows(rows, self.on).join(self, how)
        return pin(joined_df) if reread and not self.is_small else joined_df


class ShuffledLookup(Lookup):
    """A lookup that is never broadcast, for a table about as large as the other side of the join."""

    def __init__(self, table: DataFrame, on: Sequence[str]):
        super().__init__(table, on)
        self.is_small = False


class CountedLookup(Lookup):
    """A lookup aggregated from the DataFrame it is joined to, with per-key counts in ``row_count``.

    The counts identify hot keys without an extra sampling pass. They are excluded from the join
    output and don't count towards the broadcast threshold.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        schema = table.drop("row_count").schema
        row_bytes = " + ".join(
            _size_in_bytes_sql(f"`{f.name}`", f.dataType) for f in schema
        )
        observation = Observation()
        observed_df = table.observe(
            observation,
            F.expr(f"coalesce(sum(16L + {row_bytes}), 0) AS size"),
            F.expr("coalesce(sum(row_count), 0) AS total"),
            F.expr("coalesce(max(row_count), 0) AS largest"),
        )
        super().__init__(observed_df, on)
        self.counts, self.table = self.table, self.table.drop("row_count")
        self.total = observation.get["total"]
        self.largest = observation.get["largest"]
        self.is_small = observation.get["size"] <= broadcast_bytes(table.sparkSession)

    def attach(
        self, rows: DataFrame, how: str = "left", reread: bool = False
    ) -> DataFrame:
        joined_df = _CountedRows(rows, self).join(self, how)
        return pin(joined_df) if reread and not self.is_small else joined_df


def attach(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    reread: bool = False,
) -> DataFrame:
    """Join ``table`` to ``rows`` once; see :class:`Lookup`."""
    return Lookup(table, on).attach(rows, how, reread)


def attach_to_wide(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`attach`, for wide rows (e.g. text) that are cheaper to scan twice than to shuffle.

    The first join key must be an ID. If the table is too large to broadcast, a Bloom filter of its
    IDs (at most two bytes each) is broadcast instead, and only rows that pass it are shuffled.
    """
    lookup = Lookup(table, on)
    by_id = KeyedRows(rows, on[:1])
    if lookup.is_small:
        return lookup.attach(rows, how)
    # No join key is more frequent than its ID, and IDs can be sampled without reading other columns.
    is_skewed = by_id.has_hot_keys
    if lookup.n_rows > KeyBloomFilter.capacity(rows.sparkSession):
        return KeyedRows(rows, on, is_skewed).join(lookup, how)
    candidates_df, unmatched_df = KeyBloomFilter(
        lookup.table, by_id.key_hash, lookup.n_rows
    ).split(rows)
    joined_df = KeyedRows(candidates_df, on, is_skewed).join(lookup, how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


class KeyedRows:
    """The large side of one or more lookup joins on the same key. Hot keys are detected once."""

    def __init__(self, rows: DataFrame, on: Sequence[str], may_be_skewed: bool = True):
        self.rows = rows
        self.on = list(on)
        self._may_be_skewed = may_be_skewed
        self._keeps_shuffle = False
        self._kept: DataFrame | None = None

    @contextmanager
    def for_loop(self) -> Iterator["KeyedRows"]:
        """Cache the shuffled rows within the block, so repeated joins shuffle them at most once."""
        self._keeps_shuffle = True
        try:
            yield self
        finally:
            if self._kept is not None:
                self._kept.unpersist()
            self._keeps_shuffle, self._kept = False, None

    def join(self, lookup: Lookup, how: str = "left") -> DataFrame:
        """Join ``lookup``, using a broadcast join if it is small and a sort-merge join otherwise."""
        null_safe_keys = self.on if lookup.has_null_keys else []
        if lookup.is_small:
            return _equi_join(
                self.rows, broadcast(lookup.table), self.on, null_safe_keys, how
            )

        rows = self.rows
        table = lookup.table
        join_keys = self.on
        if not rows.isStreaming and self.has_hot_keys:
            # Salting by input partition ID spreads even duplicate rows and is stable on task retry.
            rows = self._salted(rows, "spark_partition_id() % coalesce(_shards, 1)")
            table = self._salted(
                table, "explode(sequence(0, coalesce(_shards, 1) - 1))"
            )
            join_keys = [*join_keys, "_salt"]
        if self._keeps_shuffle:
            if self._kept is None:
                partitioned_df = rows.repartition(
                    shuffle_partitions(rows.sparkSession), *join_keys
                )
                self._kept = partitioned_df.sortWithinPartitions(*join_keys).persist()
            rows = self._kept
        return _equi_join(
            rows, table.hint("merge"), join_keys, null_safe_keys, how
        ).drop("_salt")

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key has more rows than a single task should process."""
        return self._may_be_skewed and self._hot_keys is not None

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """Hashes of the keys that exceed one slice, with the number of shards that each needs.

        Each accounts for more than ``1 / max_slices`` of the sample, so there are fewer than
        ``max_slices`` of them and they can always be broadcast.
        """
        spark = self.rows.sparkSession
        fraction = min(1.0, SAMPLES_PER_SLICE / min_slice_rows(spark))
        sample_df = self.rows.selectExpr(f"{self.key_hash} AS _key_hash").sample(
            fraction, seed=0
        )
        counts_df, metrics = store_with_metrics(
            sample_df.groupBy("_key_hash").count(),
            checkpointed,
            total="coalesce(sum(count), 0)",
            largest="coalesce(max(count), 0)",
        )
        slice_rows = max(
            fraction * min_slice_rows(spark), metrics["total"] / max_slices(spark)
        )
        if metrics["largest"] <= slice_rows:
            return None
        hot_keys_df = counts_df.filter(f"count > {slice_rows}")
        return hot_keys_df.selectExpr(
            "_key_hash", f"int(ceil(count / {slice_rows})) AS _shards"
        )

    @property
    def key_hash(self) -> str:
        """SQL that hashes the join key cast to this side's types, so both sides hash identically."""
        types = dict(self.rows.dtypes)
        return f"xxhash64({', '.join(f'CAST(`{key}` AS {types[key]})' for key in self.on)})"

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.expr(self.key_hash))
            .join(broadcast(self._hot_keys), "_key_hash", "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_key_hash", "_shards")
        )


class _CountedRows(KeyedRows):
    """The rows that ``lookup`` was aggregated from. Hot keys come from its counts, not a sample."""

    def __init__(self, rows: DataFrame, lookup: CountedLookup):
        super().__init__(rows, lookup.on)
        self._lookup = lookup

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        spark = self.rows.sparkSession
        slice_rows = max(min_slice_rows(spark), self._lookup.total / max_slices(spark))
        if self._lookup.largest <= slice_rows:
            return None
        return self._lookup.counts.filter(f"row_count > {slice_rows}").selectExpr(
            f"{self.key_hash} AS _key_hash",
            f"int(ceil(row_count / {slice_rows})) AS _shards",
        )


def _equi_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    null_safe_keys: list[str],
    how: str,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` {'<=>' if key in null_safe_keys else '='} `{alias}`"
        for key, alias in aliases.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def _size_in_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(_size_in_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in dtype),
            ]
        )
    if isinstance(dtype, ArrayType):
        item_bytes = _size_in_bytes_sql("item", dtype.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_bytes}), 8)"
    if isinstance(dtype, MapType):
        key_bytes = _size_in_bytes_sql(f"map_keys({expr})", ArrayType(dtype.keyType))
        return f"{key_bytes} + {_size_in_bytes_sql(f'map_values({expr})', ArrayType(dtype.valueType))}"
    return "8"
