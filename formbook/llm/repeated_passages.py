"""Cross-document deduplication of long passages using a sparse suffix array.

Each window of ``min_words`` words selects a minimiser: the position whose n-gram (the anchor) has
the lowest hash. Identical windows select the same minimiser, so sampling only those suffixes, about
one in eighteen, misses no duplicates. Suffixes whose anchor occurs in at least two documents are
shuffled with their context, sorted, and compared with their neighbours in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    xxhash64,
)

from formbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    hash_windows,
    find_window_starts,
)
from formbook.llm.tasks import (
    ROW_KEY,
    Batches,
    ColumnBatch,
    to_binary_column,
    select_id_and_text,
    to_list_column,
    map_batches,
    map_groups,
    map_texts,
    text_chunks,
    with_text_hash,
)
from formbook.llm.texts import Words, flatten_bytes, split_words
from formbook.operators.joins import attach, attach_to_wide
from formbook.runtime import pin, checkpoint_result

_WORD_BYTES = 4
_SUFFIXES_PER_BATCH = 2**14


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 1024
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words that occur in multiple documents.

    For each row of ``docs`` (doc_id, text), return ``doc_id``, ``n_words``, the ``repeated_words``
    count, the passage ``spans`` (start and exclusive end in code points), the ``removed_words``
    count and the remaining ``text``. A passage is kept in the document with the lowest id and
    removed from all others. Words are split on ASCII whitespace and compared exactly.
    ``bucket_size`` caps the suffixes a task sorts per anchor and does not affect the result.

    Null text is treated as empty, and rows with a null id are left unchanged. Rows that share an id
    count as one document: each is returned, and they are not deduplicated against each other.
    Texts are never truncated. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words.")
    docs, sampler = with_text_hash(select_id_and_text(docs)), _SuffixSampler(min_words)

    def find_repeated_runs() -> DataFrame:
        suffixes = _find_shared_suffixes(docs.filter("doc_id IS NOT NULL"), sampler)
        marks = _find_repeated_windows(
            _assign_buckets(suffixes, min_words, bucket_size), sampler
        )
        runs_schema = (
            "doc_id long, text_hash long, shared array<int>, removed array<int>"
        )
        return map_batches(marks, sampler.merge, runs_schema)

    docs_with_runs = attach_to_wide(
        docs, checkpoint_result(docs.sparkSession, find_repeated_runs), ROW_KEY
    )
    schema = (
        "doc_id long, n_words long, repeated_words long, "
        "spans array<struct<start: long, end: long>>, removed_words long, text string"
    )
    return map_texts(docs_with_runs, _remove_passages, schema)


class _Suffixes(NamedTuple):
    """Minimisers and the consecutive windows that select each, as word offsets within a chunk."""

    row: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _SuffixSampler:
    min_words: int

    @property
    def choices(self) -> int:
        """Number of candidate positions per window, capped so a suffix's bitmask fits in a long."""
        return min(self.min_words - self.min_words // 3 + 1, self.min_words, 63)

    def suffixes(self, hashes: np.ndarray, offsets: np.ndarray) -> _Suffixes:
        anchors = hash_windows(hashes, self.min_words - self.choices + 1)
        # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
        minima = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts, rows = find_window_starts(offsets, self.min_words)
        minimisers = (minima[starts] & 0xFFFFFFFF).view(np.int64)
        runs = find_run_offsets(minimisers)
        first = runs[:-1]
        position = minimisers[first]
        return _Suffixes(
            rows[first], position, anchors[position], starts[first], np.diff(runs)
        )

    def anchors(self, chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_words(chunk["text"])
        suffixes = self.suffixes(words.hashes(), words.offsets)
        offsets = np.searchsorted(suffixes.row, np.arange(len(chunk) + 1))
        return (
            chunk["doc_id"],
            chunk["text_hash"],
            to_list_column(suffixes.anchor, offsets),
        )

    def contexts(self, batches: Batches) -> Iterator[ColumnBatch]:
        """Yield the words covered by the windows of each suffix whose anchor is in ``wanted``."""
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            hashes = words.hashes()
            codes = (hashes >> 32).astype(np.uint32) | 1
            suffixes = self.suffixes(hashes, words.offsets)
            shared_anchors = chunk["wanted"].flatten().to_numpy().view(np.uint64)
            selected = np.flatnonzero(np.isin(suffixes.anchor, shared_anchors))
            for indices in np.array_split(
                selected, len(selected) // _SUFFIXES_PER_BATCH + 1
            ):
                row, position, anchor, start, n_windows = (
                    column[indices] for column in suffixes
                )
                lengths = n_windows + self.min_words - 1
                context = to_binary_column(
                    codes[concat_ranges(start, lengths)], lengths_to_offsets(lengths)
                )
                row_keys = chunk["doc_id"].take(row), chunk["text_hash"].take(row)
                yield *row_keys, start - words.offsets[
                    row
                ], anchor, position - start, context

    def compare(
        self, batch: pa.RecordBatch, _group_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        """Yield per-context bitmasks of windows found in multiple documents and in an earlier one.

        A window extends both left and right of its suffix's position. Two suffixes share the window
        if they fall in the same common-prefix run in both the forward and backward suffix arrays.
        """
        data, offsets = flatten_bytes(batch["context"])
        codes = data.view(np.uint32)
        offsets = offsets // _WORD_BYTES
        lead, first_id, last_id = (
            batch[name].to_numpy() for name in ("lead", "first", "last")
        )
        starts = offsets[:-1] + lead
        suffix_lengths = np.diff(offsets) - lead
        forward = _SuffixArray.of(codes, starts, suffix_lengths, 1)
        backward = _SuffixArray.of(codes, starts - 1, lead, -1)

        shared_mask, earlier_mask = np.zeros((2, len(batch)), np.int64)
        for n_left in range(self.choices):
            n_right = self.min_words - n_left
            rows = np.flatnonzero((lead >= n_left) & (suffix_lengths >= n_right))
            run_keys = (
                forward.runs(n_right)[rows] * len(batch) + backward.runs(n_left)[rows]
            )
            _, unique_idx, group_ids = np.unique(
                run_keys, return_index=True, return_inverse=True
            )
            min_id = first_id[rows[unique_idx]]
            max_id = last_id[rows[unique_idx]]
            np.minimum.at(min_id, group_ids, first_id[rows])
            np.maximum.at(max_id, group_ids, last_id[rows])
            bit = np.int64(1) << (lead[rows] - n_left)
            shared_mask[rows] |= bit * (min_id < max_id)[group_ids]
            earlier_mask[rows] |= bit * (min_id[group_ids] < first_id[rows])
        yield batch["anchor"], batch[
            "context_hash"
        ], first_id, shared_mask, earlier_mask

    def merge(self, batches: Batches) -> Iterator[ColumnBatch]:
        """Merge each text's flagged windows into word ranges, as flattened (start, end) pairs."""
        for batch in batches:
            starts, *fields = (
                column.to_numpy() for column in batch["marks"].values.flatten()
            )
            bounds = list(pairwise(batch["marks"].offsets.to_pylist()))
            runs = (
                [self._runs(starts[a:b], masks[a:b]) for a, b in bounds]
                for masks in fields
            )
            yield batch["doc_id"], batch["text_hash"], *runs

    def _runs(self, starts: np.ndarray, masks: np.ndarray) -> np.ndarray:
        row, bit = np.divmod(
            np.unpackbits(masks.view(np.uint8), bitorder="little").nonzero(), 64
        )
        windows = np.sort(starts[row] + bit, axis=None).astype(np.int32)
        is_gap = np.ones(len(windows) + 1, bool)
        is_gap[1:-1] = np.diff(windows) > self.min_words
        return np.column_stack(
            [windows[is_gap[:-1]], windows[is_gap[1:]] + self.min_words]
        ).ravel()


class _SuffixArray(NamedTuple):
    """Suffix ranks and the longest common prefix (LCP), in words, of adjacent sorted suffixes."""

    place: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ):
        steps = np.arange(lengths.max() + 1)
        words = codes.take(starts[:, None] + direction * steps, mode="clip")
        words[steps >= lengths[:, None]] = 0
        order = words.view(f"V{words.strides[0]}").ravel().argsort()
        mismatches = words[order[1:]] != words[order[:-1]]
        mismatches[:, -1] = True
        return cls(order.argsort(), mismatches.argmax(axis=1))

    def runs(self, length: int) -> np.ndarray:
        """Return a run id per suffix, shared by suffixes with the same first ``length`` words."""
        return lengths_to_offsets(self.common < length)[self.place]


def _find_shared_suffixes(docs: DataFrame, sampler: _SuffixSampler) -> DataFrame:
    """Return suffixes whose anchor is in multiple documents. Others cost only an anchor hash."""
    doc_anchors = map_texts(
        docs, sampler.anchors, "doc_id long, text_hash long, anchors array<long>"
    )
    anchors = pin(doc_anchors).select(*ROW_KEY, explode("anchors").alias("anchor"))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    # Pin to give the join its own shuffle, which lets Spark split skewed anchor partitions.
    shared = anchors.join(pin(anchor_flags.filter("shared")), "anchor", "semi")
    shared_by_text = shared.groupBy(*ROW_KEY).agg(collect_set("anchor").alias("wanted"))
    schema = (
        "doc_id long, text_hash long, start int, anchor long, lead int, context binary"
    )
    candidate_docs = attach_to_wide(docs, shared_by_text, ROW_KEY, "inner")
    return pin(map_batches(candidate_docs, sampler.contexts, schema))


def _assign_buckets(suffixes: DataFrame, min_words: int, bucket_size: int) -> DataFrame:
    """Add the ``bucket`` key that groups suffixes for sorting, which defaults to the anchor.

    Anchors with more than ``bucket_size`` distinct contexts are split by window instead: each
    window becomes its own context, and only identical windows share a bucket.
    """
    counts = suffixes.groupBy("anchor").agg(
        count_distinct(xxhash64("context")).alias("n")
    )
    joined = attach(
        suffixes, counts.filter(col("n") > bucket_size), ["anchor"], reread=True
    )
    last_window = f"int(length(context) / {_WORD_BYTES}) - {min_words}"
    window_expr = (
        f"substring(context, skip * {_WORD_BYTES} + 1, {min_words * _WORD_BYTES})"
    )
    return (
        joined.selectExpr(
            "*", f"explode(sequence(0, if(n IS NULL, 0, {last_window}))) AS skip"
        )
        .withColumn("context", expr(f"if(n IS NULL, context, {window_expr})"))
        .withColumns({"start": expr("start + skip"), "lead": expr("lead - skip")})
        .withColumn("context_hash", xxhash64("context"))
        .withColumn("bucket", expr("if(n IS NULL, anchor, context_hash)"))
    )


def _find_repeated_windows(suffixes: DataFrame, sampler: _SuffixSampler) -> DataFrame:
    """Return ``marks`` per text: start offsets with bitmasks of the shared and removed windows.

    Identical contexts are aggregated before the shuffle, so each passage is sorted only once.
    """
    grouped = suffixes.groupBy("bucket", "anchor", "context_hash", "lead", "context")
    contexts = grouped.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    schema = "anchor long, context_hash long, first long, shared long, earlier long"
    duplicates = map_groups(contexts, ["bucket"], sampler.compare, schema).filter(
        "shared != 0"
    )
    occurrences = suffixes.select(*ROW_KEY, "start", "anchor", "context_hash")
    mark_expr = "struct(start, shared, if(doc_id = first, earlier, shared) AS removed)"
    joined = occurrences.join(duplicates, ["anchor", "context_hash"])
    return joined.groupBy(*ROW_KEY).agg(expr(f"collect_list({mark_expr}) AS marks"))


class _Runs(NamedTuple):
    """Word ranges within a chunk. The ranges for text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    first: np.ndarray
    beyond: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, bounds: pa.Array, words: Words) -> "_Runs":
        counts = bounds.value_lengths().fill_null(0).to_numpy()
        flat = bounds.flatten().to_numpy() + np.repeat(words.offsets[:-1], counts)
        return cls(flat[::2], flat[1::2], lengths_to_offsets(counts // 2))

    def per_text(self, lengths: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(lengths)[self.offsets])


def _remove_passages(chunk: pa.RecordBatch) -> ColumnBatch:
    words = split_words(chunk["text"])
    shared, removed = (_Runs.of(chunk[name], words) for name in ("shared", "removed"))
    return (
        chunk["doc_id"],
        np.diff(words.offsets),
        shared.per_text(shared.beyond - shared.first),
        _runs_to_spans(words, shared),
        removed.per_text(removed.beyond - removed.first),
        _remove_runs(words, removed),
    )


def _runs_to_spans(words: Words, runs: _Runs) -> pa.Array:
    """Convert each text's word ranges to code point spans."""
    text_start = np.repeat(words.borders[:-1], np.diff(runs.offsets))
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            text_start,
            words.starts[runs.first],
            words.ends[runs.beyond - 1],
        )
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return to_list_column(spans, runs.offsets)


def _remove_runs(words: Words, runs: _Runs) -> pa.Array:
    """Remove the given word ranges and their trailing whitespace from each text."""
    starts = words.starts[runs.first]
    text_end = np.repeat(words.borders[1:], np.diff(runs.offsets))
    lengths = (
        np.minimum(np.append(words.starts, len(words.data))[runs.beyond], text_end)
        - starts
    )
    text_offsets = words.borders - lengths_to_offsets(runs.per_text(lengths))
    return to_binary_column(
        np.delete(words.data, concat_ranges(starts, lengths)), text_offsets
    )
