import random
from collections import Counter

import pytest

from formbook.llm import queries
from formbook.llm.queries_sql import LINE_DEDUP_SQL
from formbook.llm.repeated_lines import drop_repeated_lines
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
)


def brute_force_line_dedup(rows, min_docs: int, keep_first: bool) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in sorted(rows)]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    results, seen = [], set()
    for doc_id, lines in doc_lines:
        retained_lines = []
        for line in lines:
            if doc_counts[normalize_line(line)] < min_docs or (
                keep_first and normalize_line(line) not in seen
            ):
                retained_lines.append(line)
            seen.add(normalize_line(line))
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_brute_force(spark, either_size, keep_first):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        "Home",
        " HOME\t\r",
        "\xa0home",
        "É",
        "é",
        *(prose(n, 3) for n in range(150)),
    ]
    texts = [
        "\n".join(["Menu", *rng.choices(line_pool, k=rng.randrange(9))])
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "alone\n" * 20,
        "\n".join(f"{n}\nmenu" for n in range(60_000)),
    ]
    rows = list(enumerate(texts))
    result = drop_repeated_lines(
        documents(spark, rows), min_docs=3, keep_first=keep_first
    )
    assert collect_sorted_tuples(result.drop("original")) == brute_force_line_dedup(
        rows, 3, keep_first
    )


def test_rows_with_duplicate_or_null_ids_count_as_separate_documents(spark):
    rows = [(1, "a\nb"), (1, "c\na"), (2, "d\ne"), (2, "d\ne"), (None, "a\nf\na")]
    result = drop_repeated_lines(documents(spark, rows), min_docs=3, keep_first=True)
    expected = [(1, "b"), (1, "c"), (2, "d\ne"), (2, "d\ne"), (None, "a\nf")]
    assert collect_sorted_tuples(result.select("doc_id", "text")) == expected


def test_min_key_length_is_measured_in_characters(spark):
    result = drop_repeated_lines(
        documents(spark, [(1, "éé\nabc"), (2, "éé\nabc")]), 2, 3
    )
    assert collect_sorted_tuples(result.select("text")) == [("éé",), ("éé",)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.line_dedup(spark, sample_dir), run_sql(LINE_DEDUP_SQL, sample_dir)
    )
