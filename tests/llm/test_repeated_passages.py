import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from formbook.llm import queries
from formbook.llm.repeated_passages import drop_repeated_passages
from formbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    collect_sorted_tuples,
)


def brute_force_passage_dedup(rows, width: int) -> list[tuple]:
    """Deduplicate passages by checking every ``width``-word sliding window in every document."""
    doc_ids_by_window = defaultdict(set)
    parsed_docs = []
    for doc_id, text in rows:
        words = list(re.finditer(r"(\S+)\s*", text or "", re.ASCII))
        tokens = [word[1] for word in words]
        windows = [
            hash(tuple(tokens[pos : pos + width]))
            for pos in range(len(words) - width + 1)
        ]
        windows = windows if doc_id is not None else []
        parsed_docs.append((doc_id, text or "", words, windows))
        for window in windows:
            doc_ids_by_window[window].add(doc_id)

    results = []
    for doc_id, text, words, windows in parsed_docs:
        repeated, removed = set(), set()
        for pos, window in enumerate(windows):
            if len(doc_ids_by_window[window]) > 1:
                repeated.update(range(pos, pos + width))
            if min(doc_ids_by_window[window]) < doc_id:
                removed.update(range(pos, pos + width))
        position_groups = groupby(range(len(words)), repeated.__contains__)
        runs = [list(run) for is_repeated, run in position_groups if is_repeated]
        spans = [(words[run[0]].start(), words[run[-1]].end(1)) for run in runs]
        deduped_text = "".join(
            word[0] for pos, word in enumerate(words) if pos not in removed
        )
        deduped_text = text[: words[0].start()] + deduped_text if words else text
        results.append(
            (doc_id, len(words), len(repeated), spans, len(removed), deduped_text)
        )
    return sort_rows(results)


def collect_repeated_passages(spark, rows, **options) -> list[tuple]:
    result = drop_repeated_passages(documents(spark, rows), **options).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in result
    )


def test_detects_repeated_passages_with_exact_word_boundaries(spark):
    long_passage = prose(1, 200)
    min_length_passage = prose(2, 50)
    short_passage = prose(3, 49)
    texts = [
        f"é 😀 {prose(4, 30)} {long_passage} {prose(5, 7)}\n{min_length_passage} one {short_passage}",
        f" {min_length_passage.replace(' ', '\t\n')} two {short_passage} {prose(6, 80)}",
        f"{replace_random_words(long_passage, 2, seed=1)} ",
        f"{prose(7, 100_000)} {long_passage}",
        f"{prose(8, 60)} {prose(8, 60)}",
        "ha " * 300,
        "ha " * 60,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (30, prose(9, 70)),
        (30, prose(9, 70)),
        (30, long_passage),
        (None, long_passage),
    ]
    result = collect_repeated_passages(spark, rows)
    assert result == brute_force_passage_dedup(rows, 50)
    assert {row[0]: row[2] for row in result if row[0] in (0, 1, 4)} == {
        0: 250,
        1: 50,
        4: 0,
    }


@pytest.mark.parametrize(("width", "vocabulary"), [(2, 40), (7, 3), (12, 2), (100, 1)])
def test_handles_small_vocabulary_with_many_partial_matches(spark, width, vocabulary):
    rng = random.Random(width)
    rows = [(n, prose(n, rng.randrange(150), vocabulary)) for n in range(25)]
    assert collect_repeated_passages(
        spark, rows, min_words=width
    ) == brute_force_passage_dedup(rows, width)


def test_skewed_passage_bucket_is_split_by_window(spark, as_if_huge):
    passage = prose(0, 70)
    rows = [
        (n, f"{prose(n, 40)} {replace_random_words(passage, n % 2, n)} {prose(-n, 9)}")
        for n in range(1, 60)
    ]
    assert collect_repeated_passages(
        spark, rows, bucket_size=4
    ) == brute_force_passage_dedup(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert collect_repeated_passages(spark, []) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [(row[0], row[2], row[4]) for row in brute_force_passage_dedup(rows, 50)]
    result = queries.passage_dedup(spark, sample_dir)
    assert collect_sorted_tuples(
        result.select("doc_id", "repeated_words", "removed_words")
    ) == sort_rows(expected)
