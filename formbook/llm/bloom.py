"""Bloom filters of the hashes seen at least once and at least twice, built on the executors.

Each hash sets four bits in one 64-bit word. During the build, the filters are far too large to
saturate and are stored sparsely as their non-zero words: each task builds partial filters, and
Spark merges them by stripe. The requested filter is then folded to fit the broadcast limit. Its
false positive rate grows with the number of hashes, but it has no false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from formbook.llm.arrays import find_run_offsets
from formbook.llm.tasks import (
    Batches,
    ColumnBatch,
    to_list_column,
    map_batches,
    map_groups,
    text_chunks,
)
from formbook.runtime import broadcast_bytes, shuffle_partitions

_BIT_SHIFTS = (58, 52, 46, 40)
_MAX_FILTER_WORDS = 2**31
_CHUNKS_PER_BATCH = 32


class BloomFilter:
    """A set of hashes that may return false positives. Its size in words is a power of two."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that the filter might contain."""
        words = self.words[_word_indices(hashes, len(self.words))]
        candidates = np.flatnonzero(words)
        return candidates[_bit_masks(hashes[candidates]) & ~words[candidates] == 0]


class _Sightings(NamedTuple):
    """Two sparse filters keyed by word index: bits set at least once and bits set at least twice."""

    numbers: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    def merged(self) -> "_Sightings":
        """Merge entries by word index. A bit set in ``once`` by two entries is set in ``twice``."""
        order = self.numbers.argsort()
        word_indices, once, twice = (column[order] for column in self)
        stride = 1
        while len(
            duplicates := np.flatnonzero(
                word_indices[:-stride] == word_indices[stride:]
            )
        ):
            twice[duplicates] |= twice[duplicates + stride] | (
                once[duplicates] & once[duplicates + stride]
            )
            once[duplicates] |= once[duplicates + stride]
            stride *= 2
        run_starts = find_run_offsets(word_indices)[:-1]
        return _Sightings(word_indices[run_starts], once[run_starts], twice[run_starts])


def broadcast_bloom_filter(
    texts_df: DataFrame,
    hashes_of: Callable[[pa.Array], np.ndarray],
    twice: bool,
    spread: float,
) -> Broadcast:
    """Broadcast a Bloom filter of the hashes that ``hashes_of`` computes from the ``text`` column.

    If ``twice`` is true, include only hashes that occur more than once. The filter uses about
    ``spread`` words per hash, capped at the broadcast limit, so a small corpus gets a small filter.
    """
    spark = texts_df.sparkSession
    size = _floor_power_of_two(broadcast_bytes(spark) // 8)
    # Words that fold to the same index share a stripe, so at most ``size`` words are collected.
    stripes = min(_floor_power_of_two(4 * shuffle_partitions(spark)), size)
    partials_df = map_batches(
        texts_df.select("text"),
        partial(_build_partial_filters, hashes_of=hashes_of, stripes=stripes),
        "stripe int, numbers array<int>, once array<long>, twice array<long>",
    )
    merge = partial(_merge_partial_filters, size=size, twice=twice)
    merged = map_groups(
        partials_df, ["stripe"], merge, "number int, bits long"
    ).toArrow()
    word_indices, bits = (column.to_numpy() for column in merged.columns)
    words = np.zeros(
        min(size, _floor_power_of_two(2 * spread * len(word_indices))), np.uint64
    )
    np.bitwise_or.at(words, word_indices % len(words), bits.view(np.uint64))
    return spark.sparkContext.broadcast(BloomFilter(words))


def _build_partial_filters(
    batches: Batches, hashes_of: Callable, stripes: int
) -> Iterator[ColumnBatch]:
    chunk_hashes = (hashes_of(chunk["text"]) for chunk in text_chunks(batches))
    for hashes in map(np.concatenate, batched(chunk_hashes, _CHUNKS_PER_BATCH)):
        word_indices = _word_indices(hashes, _MAX_FILTER_WORDS)
        filters = _Sightings(
            word_indices, _bit_masks(hashes), np.zeros_like(hashes)
        ).merged()
        order = np.argsort(filters.numbers % stripes)
        stripe_ids = filters.numbers[order] % stripes
        offsets = find_run_offsets(stripe_ids)
        yield stripe_ids[offsets[:-1]], *(
            to_list_column(column[order], offsets) for column in filters
        )


def _merge_partial_filters(
    stripes: pa.RecordBatch, _: np.ndarray, size: int, twice: bool
) -> Iterator[ColumnBatch]:
    filters = _Sightings(
        *(stripes[name].flatten().to_numpy() for name in _Sightings._fields)
    ).merged()
    bits = filters.twice if twice else filters.once
    word_indices = filters.numbers[bits != 0] % size
    bits = bits[bits != 0]
    folded = _Sightings(word_indices, bits, bits).merged()
    yield folded.numbers, folded.once


def _word_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (size - 1)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
    )


def _floor_power_of_two(value: float) -> int:
    return 1 << max(int(value), 1).bit_length() - 1
