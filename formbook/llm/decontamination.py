"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Literal and template windows (n-grams) are joined on their hash. A Bloom filter of the benchmark's
windows drops nearly all non-matching windows map-side, so only candidate matches are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    collect_set,
    expr,
    inline,
    size,
    struct,
)

from formbook.llm.bloom import broadcast_bloom_filter
from formbook.llm.tasks import (
    ROW_KEY,
    Batches,
    ColumnBatch,
    select_id_and_text,
    to_list_column,
    map_batches,
    text_chunks,
    with_original,
    with_text_hash,
)
from formbook.llm.templates import WordKind, Windows, Wording
from formbook.operators.joins import attach, attach_to_wide
from formbook.runtime import pin, checkpoint_result

_WINDOW_SCHEMA = (
    "id long, text_hash long, hash long, symbol long, slots array<long>, "
    "start int, end int, n_words int"
)
_MATCH_SCHEMA = (
    "struct<symbol long, start int, end int, wanted array<long>, found array<long>>"
)
_EVIDENCE_SCHEMA = (
    "doc_id long, text_hash long, item_id long, item_hash long, item_words int, "
    "covered array<int>, changed array<long>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if matching windows cover at least ``min_words`` or all of its words.

    Windows are ``width`` symbols long, so shorter items cannot be detected. Aligned template
    windows count only if at least ``min_consistency`` of their slots fit a single substitution:
    each value always has the same replacement, and distinct names stay distinct.
    """

    width: int = 8
    min_words: int = 13
    min_consistency: float = 0.8

    def windows(self, wording: Wording) -> tuple[Windows, Windows]:
        return wording.literal_windows(self.width), wording.template_windows(self.width)

    def hashes(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [windows.hashes for windows in self.windows(Wording.of(texts))]
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text) found in it.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, ``matched_words`` and
    ``changed_slots``, which is 0 for a verbatim copy.
    """
    items_df = with_text_hash(select_id_and_text(benchmark_df, "item_id").distinct())

    def find_overlaps() -> DataFrame:
        bloom_filter = broadcast_bloom_filter(
            items_df, rule.hashes, twice=False, spread=8
        )
        item_windows_df = map_batches(
            items_df, partial(_extract_windows, rule=rule), _WINDOW_SCHEMA
        )
        item_windows_df = item_windows_df.select(
            "hash", struct(*item_windows_df.drop("hash").columns).alias("item")
        )
        extract_candidates = partial(_extract_windows, rule=rule, known=bloom_filter)
        candidates_df = pin(
            map_batches(
                with_text_hash(select_id_and_text(docs_df)),
                extract_candidates,
                _WINDOW_SCHEMA,
            )
        )
        overlaps_df = _compute_overlaps(
            attach(candidates_df, item_windows_df, ["hash"], "inner"), rule
        )
        return overlaps_df.filter(
            f"matched_words >= least(item_words, {rule.min_words})"
        )

    return checkpoint_result(docs_df.sparkSession, find_overlaps)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Flag each row of ``docs_df`` as contaminated or clean.

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``item_id``, ``matched_words`` and
    ``changed_slots`` for the item with the most matched words. Ties go to the lowest ``item_id``.

    Null and empty texts on either side never match, and long texts are not truncated. Each row is
    evaluated on its own text, including duplicates and rows with a null id. Benchmark items are
    deduplicated. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    best_match_expr = (
        "min(struct(-matched_words, item_id, matched_words, changed_slots)) AS best"
    )
    overlaps = find_contamination(docs_df, benchmark_df, rule).groupBy(*ROW_KEY)
    overlaps = overlaps.agg(F.count("*").alias("n"), expr(best_match_expr))
    return attach(
        with_text_hash(select_id_and_text(docs_df)).select(*ROW_KEY), overlaps, ROW_KEY
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.matched_words, 0) AS matched_words",
        "coalesce(best.changed_slots, 0) AS changed_slots",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows of ``docs_df`` that :func:`flag_contaminated` flags, keeping all columns."""
    contaminated_keys_df = (
        find_contamination(docs_df, benchmark_df, rule).select(*ROW_KEY).distinct()
    )
    return attach_to_wide(
        with_original(docs_df), contaminated_keys_df, ROW_KEY, "anti"
    ).select("original.*")


def _extract_windows(
    batches: Batches, rule: ContaminationRule, known: Broadcast | None = None
) -> Iterator[ColumnBatch]:
    """Yield the windows of each text, prefiltered by the Bloom filter ``known`` if provided."""
    for chunk in text_chunks(batches):
        wording = Wording.of(chunk["text"])
        for windows in rule.windows(wording):
            selected = known.value.suspects(windows.hashes) if known else slice(None)
            rows = windows.rows[selected]
            starts = windows.starts[selected]
            slots = windows.slots[starts[:, None] + np.arange(rule.width)]
            yield (
                chunk[0].take(rows),
                chunk["text_hash"].take(rows),
                windows.hashes[selected],
                starts,
                to_list_column(slots.ravel(), np.arange(len(rows) + 1) * rule.width),
                windows.words[starts] - wording.offsets[rows],
                windows.words[starts + rule.width] - wording.offsets[rows],
                np.diff(wording.offsets)[rows],
            )


def _compute_overlaps(matches_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Count the matched item words and changed slots for each (document, item) pair.

    Windows with the same offset between item and document belong to one occurrence of the item.
    Occurrences are evaluated separately, so group size is bounded by the item's length no matter
    how often a document repeats it.
    """
    pair_cols = ["id", "text_hash", "item.id", "item.text_hash", "item.n_words"]
    match = struct("item.symbol", "item.start", "item.end", "item.slots", "slots").cast(
        _MATCH_SCHEMA
    )
    occurrences_df = matches_df.groupBy(*pair_cols, expr("symbol - item.symbol")).agg(
        collect_list(match)
    )
    key_cols = [*ROW_KEY, "item_id", "item_hash", "item_words"]

    def evaluate_occurrences(batches: Batches) -> Iterator[ColumnBatch]:
        for batch in batches:
            evidence = [
                _collect_evidence(windows.values, rule) for windows in batch["windows"]
            ]
            yield *batch.select(key_cols).columns, *map(
                list, zip(*evidence, strict=True)
            )

    return (
        map_batches(
            occurrences_df.toDF(*key_cols, "shift", "windows"),
            evaluate_occurrences,
            _EVIDENCE_SCHEMA,
        )
        .select(*key_cols, inline(arrays_zip("covered", "changed")))
        .groupBy(key_cols)
        .agg(
            size(collect_set("covered")).alias("matched_words"),
            size(collect_set("changed")).alias("changed_slots"),
        )
        .drop("item_hash")
    )


def _collect_evidence(
    windows: pa.StructArray, rule: ContaminationRule
) -> tuple[list[int], list[int]]:
    """Return the positions of the matched words and changed slots for one occurrence of an item."""
    literal_positions = set()
    template_positions = set()
    slots = {}
    columns = (column.to_pylist() for column in windows.flatten())
    for symbol, start, end, item_slots, doc_slots in zip(*columns, strict=True):
        (template_positions if any(item_slots) else literal_positions).update(
            range(start, end)
        )
        pairs = enumerate(zip(item_slots, doc_slots, strict=True), symbol)
        slots.update((pos, pair) for pos, pair in pairs if pair[0])
    if (
        not slots
        or _substitution_consistency(list(slots.values())) < rule.min_consistency
    ):
        return list(literal_positions), []
    return list(literal_positions | template_positions), [
        pos for pos, (old, new) in slots.items() if old != new
    ]


def _substitution_consistency(slots: list[tuple[int, int]]) -> float:
    """Return the fraction of (old, new) pairs that fit one mapping, built greedily by frequency."""
    mapped_values = set()
    used_names = set()
    n_consistent = 0
    for (old, new), count in Counter(sorted(slots)).most_common():
        if old not in mapped_values and new not in used_names:
            n_consistent += count
            mapped_values.add(old)
            if new % 4 == WordKind.NAME:
                used_names.add(new)
    return n_consistent / len(slots)
