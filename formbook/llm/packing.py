"""Training sequence packing using sum-of-squares bin packing (Csirik et al., 2006)."""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from formbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from formbook.llm.pretokens import Encoder
from formbook.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    to_list_column,
    map_groups,
    map_texts,
)
from formbook.runtime import pin

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Split ``docs`` with :func:`split_documents` and pack the pieces with :func:`pack_pieces`."""
    return pack_pieces(
        split_documents(docs, tokenizer_path, capacity, eos_id), capacity
    )


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id``, and split any longer than ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token
    offset in the document, ``length``, ``ids_crc32`` and, if ``with_ids`` is set, the token
    ``ids``. Only a document's first piece may be shorter than ``capacity``.

    A null or empty text produces one piece containing ``eos_id``. Every row is treated as a
    document, including duplicates and rows with a null id. Empty input returns no rows.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = encoder.value.ids(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], eos_id).astype("<u4"),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        row_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        piece_offsets = lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(piece_offsets.tolist())
        ]
        columns = [
            batch["doc_id"].take(row_idx),
            piece_idx,
            ends - lengths,
            lengths,
            checksums,
        ]
        return [*columns, to_list_column(ids, piece_offsets)] if with_ids else columns

    return map_texts(
        select_id_and_text(docs),
        split_batch,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int, shard_size: int = 2**16) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is at most ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_size`` rows, each with the length
    distribution of the whole corpus, and the shards are packed in parallel. The hash also breaks
    ties between equal lengths, so the result doesn't depend on how the input is partitioned.
    """
    pieces = pin(pieces.drop("sequence_id", "offset"))
    columns = pieces.columns
    n_shards = max(ceil(pieces.count() / shard_size), 1)
    hashed = pieces.select(
        struct(*columns).alias("piece"), xxhash64(*columns).alias("draw")
    )

    def pack_batch(
        batch: pa.RecordBatch, shard_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        for start, end in pairwise(shard_offsets):
            shard = batch.slice(start, end - start).sort_by("draw")
            sequence_ids, offsets = _pack_shard(
                shard["piece"].field("length").to_numpy(), capacity
            )
            yield *shard["piece"].flatten(), shard[
                "shard"
            ].to_numpy() << 32 | sequence_ids, offsets

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(
        hashed.withColumn("shard", pmod("draw", n_shards)),
        ["shard"],
        pack_batch,
        schema,
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return packed sequences: ``sequence_id``, token ``ids``, and per-piece ``doc_ids`` and
    ``offsets``. Nulls, empty texts and duplicates are handled as in :func:`split_documents`.
    """
    pieces = split_documents(docs, tokenizer_path, capacity, eos_id, with_ids=True)
    pieces = pin(pieces.withColumn("key", monotonically_increasing_id()))
    packed = pieces.join(pack_pieces(pieces.select("key", "length"), capacity), "key")
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_shard(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`pack_sum_of_squares` on several orderings and return the result with fewest bins.

    Long pieces come first, in descending length. The short pieces that fill the gaps stay in random
    order, since the algorithm relies on a steady mix of lengths. Each ordering uses a different
    threshold for short pieces.
    """
    packings = []
    for threshold in (capacity // 8, capacity // 4, 0):
        order = np.argsort(-np.where(lengths > threshold, lengths, 0), kind="stable")
        packings.append(
            np.stack(pack_sum_of_squares(lengths[order], capacity))[:, order.argsort()]
        )
    return tuple(min(packings, key=lambda packing: packing[0].max()))


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and its offset in that bin.

    With ``n[gap]`` open bins for each remaining gap, an item goes in the bin that minimizes the sum
    of all ``n[gap] ** 2``. Ties go to the smallest gap.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from, or added to, each gap's count. An
    # empty bin is always available, and neither empty nor full bins contribute to the sum.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = open_bins[gap].pop()
            update_costs(gap)
        if new_gap:
            open_bins[new_gap].append(bin_id)
            update_costs(new_gap)
        bins[item], offsets[item] = bin_id, capacity - gap
    return bins, offsets
