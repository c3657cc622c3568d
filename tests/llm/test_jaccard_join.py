import random
from itertools import combinations

import numpy as np
import pytest

from formbook.llm import queries
from formbook.llm.arrays import mix64
from formbook.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from formbook.llm.queries_sql import JACCARD_GROUPS_SQL
from formbook.llm.signature_trees import (
    EITHER_SIDE,
    find_candidate_pairs,
    build_signatures,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    brute_force_components,
    prose,
    collect_sorted_tuples,
)


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def brute_force_clusters(rows, width: int, percent: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts if words}

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations([doc for doc in doc_shingles if doc[0] is not None], 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if meets_jaccard_threshold(a, b, percent)
    ]
    cluster_ids = brute_force_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in doc_shingles
    )


def test_signature_trees_keep_all_similar_pairs_and_prune_most_others():
    rng = random.Random(0)
    bases = [set(rng.sample(range(10**6), rng.randrange(20, 60))) for _ in range(40)]
    sets = [
        rng.choice(bases) | set(rng.sample(range(10**6), rng.randrange(8)))
        for _ in range(400)
    ]
    sizes = np.array(list(map(len, sets)))
    tokens = mix64(np.array([token for token_set in sets for token in token_set]))
    bitmaps = build_signatures(tokens, sizes, np.full(400, 4)).reshape(400, 4)
    trees = np.minimum(np.arange(400) % 7, 2)
    sides = np.where(trees == 1, np.arange(400) % 2, EITHER_SIDE)

    batches = find_candidate_pairs(trees, sides, sizes, bitmaps, 80)
    candidates = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    eligible_pairs = {
        (a, b)
        for a, b in combinations(range(400), 2)
        if trees[a] == trees[b] and (sides[a] != sides[b] or sides[a] == EITHER_SIDE)
    }
    assert (
        {
            (a, b)
            for a, b in eligible_pairs
            if meets_jaccard_threshold(sets[a], sets[b], 80)
        }
        <= set(candidates)
        <= eligible_pairs
    )
    assert len(set(candidates)) == len(candidates) < len(eligible_pairs) / 20


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 30)])
def test_clusters_match_brute_force_near_threshold(spark, width, percent):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "WORD", "two words", "É", "é"]
    for size in (8, 23, 34, 66, 130, 260):
        base = prose(size, size)
        texts += [replace_random_words(base, seed % 4, seed) for seed in range(8)]
        texts += [
            prose(size, size - num_dropped)
            for num_dropped in range(0, size // 3, size // 8)
        ]
    texts += [prose(9, 100_000), replace_random_words(prose(9, 100_000), 500, seed=1)]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (3, texts[3]), (4, prose(66, 66)), (None, prose(66, 66))]
    result_df = cluster_near_duplicates(documents(spark, rows), width, percent)
    assert collect_sorted_tuples(result_df) == brute_force_clusters(
        rows, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, prose(1, 20)), (2, prose(1, 23)), (3, prose(2, 19)), (4, prose(2, 22))]
    result_df = cluster_near_duplicates(documents(spark, rows), width=4, percent=85)
    assert collect_sorted_tuples(result_df) == [
        (1, 17, 1),
        (2, 20, 1),
        (3, 16, 3),
        (4, 19, 4),
    ]


def test_skewed_blocks_preserve_matches_across_tiles(spark, either_size):
    base = prose(0, 150)
    near_duplicates = [replace_random_words(base, 1, seed) for seed in range(60)]
    outliers = [replace_random_words(base, 6, 100 + seed) for seed in range(25)]
    texts = [
        *near_duplicates,
        *outliers,
        *(replace_random_words(text, 1, 200) for text in outliers),
        *[base] * 40,
    ]
    rows = list(enumerate(texts))
    result_df = cluster_near_duplicates(documents(spark, rows), tile_size=6)
    assert collect_sorted_tuples(result_df) == brute_force_clusters(rows, 5, 80)


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    text = prose(1, 200)
    docs_df = documents(
        spark,
        [(5, text), (2, replace_random_words(text, 1, 1)), (7, None), (None, text)],
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("NOT doc_id <=> 5"))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(JACCARD_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.jaccard_groups(spark, sample_dir), expected)
