"""Helpers for running NumPy code over Spark partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.llm.arrays import find_run_offsets
from formbook.llm.texts import CHUNK_BYTES, chunk_offsets
from formbook.runtime import ship_library

ROW_KEY = ["doc_id", "text_hash"]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
# Output rows in columnar form: one list or array per column.
ColumnBatch = Sequence[list | np.ndarray | pa.Array]


def select_id_and_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only the id (as a long) and the text (as ``text``) to avoid column name collisions."""
    return docs.select(
        docs[id_col].cast("long").alias(id_col),
        docs[text_col].cast("string").alias("text"),
    )


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish rows that share an id, since findings are per text."""
    return docs.withColumn("text_hash", xxhash64("text"))


def with_original(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``text_hash``, with the input row nested in ``original``."""
    nested_df = docs.select(struct("*").alias("original"))
    columns = (
        "bigint(original.doc_id) AS doc_id",
        "string(original.text) AS text",
        "original",
    )
    return with_text_hash(nested_df.selectExpr(*columns))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured.

    Several copies of each batch are held off-heap, so with document-sized rows Spark's 64 MB
    default can use hundreds of megabytes per core.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[ColumnBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into smaller chunks to limit the size of a worker's temporary arrays."""
    for batch in batches:
        for start, end in pairwise(chunk_offsets(batch["text"], chunk_bytes)):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[ColumnBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets with each batch.

    Unlike ``applyInArrow``, this makes one call per batch rather than one per group. Keys must be
    non-null integers, and the caller must bound the group size. Pass ``order`` if ``func`` depends
    on row order within a group; otherwise a retried task could return different rows.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Batches) -> Iterator[ColumnBatch]:
        buffered = []
        for input_batch in batches:
            batch = pa.concat_batches([*buffered, input_batch])
            complete_offsets = find_group_offsets(batch)[:-1]
            if complete_offsets[-1]:
                yield from func(batch.slice(0, complete_offsets[-1]), complete_offsets)
            buffered = [batch.slice(complete_offsets[-1])]
        for batch in buffered:
            yield from func(batch, find_group_offsets(batch))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), _to_signed(values))


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_arrow(column: list | np.ndarray | pa.Array, dtype: pa.DataType) -> pa.Array:
    return (
        column.cast(dtype)
        if isinstance(column, pa.Array)
        else pa.array(_to_signed(column), dtype)
    )


def _to_signed(column):
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    is_unsigned = isinstance(column, np.ndarray) and column.dtype == np.uint64
    return column.view(np.int64) if is_unsigned else column
