"""Word shingle sets and the compact profiles used to partition them in the Jaccard join."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formbook.llm.arrays import (
    HashTable,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    hash_spans,
    hash_windows,
    find_window_starts,
)
from formbook.llm.signature_trees import build_signatures
from formbook.llm.tasks import ColumnBatch, to_binary_column, to_list_column, map_texts
from formbook.llm.texts import ROW_BITS, split_words
from formbook.runtime import store_with_metrics

SHINGLE_BITS = 64 - ROW_BITS

_MAX_FREQUENT_SHINGLES = 2**19
_COUNTING_CHUNK_BYTES = 2**21
_MIN_CHUNK_FREQUENCY = 3


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes, concatenated in row order."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle each text. Texts under ``width`` words get one shingle; blank texts get none."""
        words = split_words(texts)
        hashes = words.hashes(lower=True)
        offsets = words.offsets
        starts, rows = find_window_starts(offsets, width)
        short_rows = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < width))
        short_hashes = hash_spans(hashes, offsets[short_rows], offsets[short_rows + 1])
        shingles = (
            np.concatenate([hash_windows(hashes, width)[starts], short_hashes])
            >> ROW_BITS
        )
        keys = np.sort(
            np.concatenate([rows, short_rows]).astype(np.uint64) << SHINGLE_BITS
            | shingles
        )
        keys = keys[find_run_offsets(keys)[:-1]]
        sizes = np.bincount((keys >> SHINGLE_BITS).view(np.int64), minlength=len(texts))
        return cls(keys & (1 << SHINGLE_BITS) - 1, sizes)


class FrequentShingles(NamedTuple):
    """Frequent shingles ranked by ascending frequency, with a representative document per rank."""

    ranks: HashTable
    holders: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, width: int) -> "FrequentShingles":
        """Count shingles across all documents, shuffling only those that recur within a chunk.

        Each retained shingle accounts for more than ``1 / _MAX_FREQUENT_SHINGLES`` of the total,
        which bounds the table size. The join is exact with any such table; accurate frequencies
        keep its blocks small.
        """

        def count_shingles(chunk: pa.RecordBatch) -> ColumnBatch:
            sets = ShingleSets.of(chunk["text"], width)
            keys = np.sort(
                sets.shingles << ROW_BITS
                | lengths_to_segment_ids(sets.sizes).astype(np.uint64)
            )
            offsets = find_run_offsets(keys >> ROW_BITS)
            is_frequent = np.diff(offsets) >= _MIN_CHUNK_FREQUENCY
            shingles, rows = np.divmod(keys[offsets[:-1][is_frequent]], 1 << ROW_BITS)
            return (
                shingles,
                np.diff(offsets)[is_frequent],
                chunk["doc_id"].take(rows).fill_null(0),
            )

        chunk_counts = map_texts(
            docs,
            count_shingles,
            "shingle long, n long, holder long",
            _COUNTING_CHUNK_BYTES,
        )
        counts = chunk_counts.groupBy("shingle").agg(
            F.sum("n").alias("n"), F.min("holder").alias("holder")
        )
        counts, metrics = store_with_metrics(counts, total="coalesce(sum(n), 0)")
        table = counts.filter(
            col("n") > metrics["total"] / _MAX_FREQUENT_SHINGLES
        ).toArrow()
        table = table.sort_by([("n", "ascending"), ("shingle", "ascending")])
        shingles = table["shingle"].to_numpy().view(np.uint64)
        return cls(
            HashTable.of(shingles, np.arange(len(table))), table["holder"].to_numpy()
        )


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return one row per document and size band that could contain a similar set.

    Bands double in size, and two sets are compared in the smaller set's ``home`` band. The band
    determines the ``signature`` width, at two to four bits per shingle. Identical sets have the
    same ``fingerprint``.

    With shingles ordered by ascending frequency, two similar sets must share a shingle within the
    first ``100 - threshold_pct`` per cent of each (prefix filtering; Chaudhuri, Ganti and Kaushik,
    2006). ``rare`` lists the prefix's infrequent shingles, tagged with the band, and ``holders``
    lists a representative document id for each frequent one.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        FrequentShingles.of(docs, width)
    )

    def profile_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        shingles, sizes = ShingleSets.of(chunk["text"], width)
        offsets = lengths_to_offsets(sizes)
        min_overlap = -(-threshold_pct * sizes // 100)
        fingerprints = np.column_stack(
            [segment_sums(mix64(shingles << 1 | salt), offsets) for salt in (0, 1)]
        )
        ranks = frequent_bc.value.ranks.get(shingles)
        order = np.argsort((lengths_to_segment_ids(sizes) << 32) + ranks, kind="stable")

        n_bands = _band(sizes) - _band(min_overlap) + 1
        row = lengths_to_segment_ids(n_bands)
        band_offset = concat_ranges(0, n_bands)
        band = _band(sizes[row]) - band_offset
        size = sizes[row]
        bitmaps = build_signatures(
            shingles[concat_ranges(offsets[row], size)], size, 1 << band
        )

        prefix_len = np.minimum(size - min_overlap[row] + 1, size)
        prefix_idx = order[concat_ranges(offsets[row], prefix_len)]
        prefix_offsets = lengths_to_offsets(prefix_len)
        band_keys = np.repeat(band, prefix_len) << SHINGLE_BITS | shingles[
            prefix_idx
        ].view(np.int64)
        is_rare = ranks[prefix_idx] < 0
        representative_ids = frequent_bc.value.holders[ranks[prefix_idx[~is_rare]]]
        return (
            chunk["doc_id"].take(row),
            size,
            band,
            band_offset == 0,
            to_binary_column(fingerprints[row].ravel(), 2 * np.arange(len(row) + 1)),
            to_binary_column(bitmaps, lengths_to_offsets(1 << band)),
            to_list_column(
                band_keys[is_rare], lengths_to_offsets(is_rare)[prefix_offsets]
            ),
            to_list_column(
                representative_ids, lengths_to_offsets(~is_rare)[prefix_offsets]
            ),
        )

    schema = (
        "doc_id long, size long, band int, home boolean, fingerprint binary, signature binary, "
        "rare array<long>, holders array<long>"
    )
    return map_texts(docs, profile_chunk, schema)


def _band(sizes: np.ndarray) -> np.ndarray:
    """Return the size band: 0 for up to 31 shingles, increasing by one with each doubling."""
    return np.frexp(sizes // 32)[1].astype(np.int64)
