from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from formbook.llm.arrays import HashTable, mix64, hash_spans
from formbook.llm.bit_counts import count_bits
from formbook.llm.bloom import broadcast_bloom_filter
from formbook.llm.tasks import map_groups
from formbook.llm.texts import ROW_BITS, chunk_offsets, flatten_bytes, split_words
from formbook.llm.tiles import replicate_to_tile_pairs
from formbook.runtime import BROADCAST_BYTES
from tests.llm.corpus import documents


@given(
    st.lists(st.binary(max_size=40) | st.sampled_from([b"\0" * n for n in range(20)]))
)
def test_span_hashes_match_iff_spans_are_equal(values):
    data, offsets = flatten_bytes(pa.array([b"ahead", *values], pa.binary())[1:])
    hashes = hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(st.lists(st.none() | st.text("ab é\t\n\x0b\r\x0e\xa0"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [
        words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)
    ]
    expected = [(text or "").encode().split() for text in texts]
    assert actual == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))


def test_hash_table_handles_collisions():
    keys = np.arange(200, dtype=np.uint64) << 32
    table = HashTable.of(keys[:100], np.arange(100))
    assert table.get(keys).tolist() == [*range(100), *[-1] * 100]
    with pytest.raises(ValueError, match="full"):
        table.add(keys[100:], np.arange(100))


@pytest.mark.parametrize("heaviest", [1, 15, 16, 10**6])
@pytest.mark.parametrize("sizes", [[0], [1, 0, 254, 255, 256, 0], [3] * 400, [2000]])
def test_packed_bit_counts_match_unpacked_counts(sizes, heaviest):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 2**64, (50, 32), np.uint64)
    vectors[:, 0] = 2**64 - 1
    groups = np.repeat(np.arange(len(sizes)), sizes)
    members = rng.integers(50, size=len(groups))
    weights = rng.integers(heaviest, size=len(groups))
    weighted = np.unpackbits(vectors.view(np.uint8), axis=1)[members] * (
        weights[:, None] + 1
    )
    expected = [weighted[groups == group].sum(axis=0) for group in range(len(sizes))]
    assert np.array_equal(
        count_bits(vectors, members, weights + 1, groups, len(sizes)), expected
    )


def test_chunks_of_empty_texts_respect_row_limit():
    assert np.diff(chunk_offsets(pa.array([""] * 10000), 2**19)).max() <= 2**ROW_BITS


def test_map_groups_does_not_split_groups_across_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")

    def get_group_sizes(batch, offsets):
        yield batch["key"].take(offsets[:-1]), np.diff(offsets)

    actual = map_groups(df, ["key"], get_group_sizes, "key long, size long").collect()
    assert sorted(map(tuple, actual)) == [(key, 2 * key + 1) for key in range(20)]


@pytest.mark.parametrize(("limit", "most_false"), [(2**20, 250), (64, 5000)])
def test_bloom_filter_detects_all_duplicates_within_size_limit(
    spark, set_conf, limit, most_false
):
    set_conf(BROADCAST_BYTES, str(limit))
    docs_df = documents(spark, enumerate(map(str, [*range(5100), *range(100)])))
    bloom_filter = broadcast_bloom_filter(
        docs_df, lambda t: mix64(t.cast("int64").to_numpy()), twice=True, spread=0.25
    )
    candidates = set(bloom_filter.value.suspects(mix64(np.arange(5100))).tolist())
    assert candidates >= set(range(100))
    assert len(candidates) - 100 <= most_false
    assert bloom_filter.value.words.nbytes <= limit


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark):
    members_df = spark.range(230).selectExpr("id", "int(id >= 220) AS grp")
    cells = replicate_to_tile_pairs(
        members_df, "grp", "id", lit(1 / 20), col("id").between(30, 219)
    ).toPandas()
    pair_counts = Counter()
    for (_, low, high), cell in cells.groupby(["grp", "low_tile", "high_tile"]):
        assert len(cell) <= 70
        for a, b in combinations(sorted(zip(cell.id, cell.tile, strict=True)), 2):
            pair_counts[a[0], b[0]] += {a[1], b[1]} == {low, high}
    unresolved_pairs = [pair for pair in combinations(range(220), 2) if pair[0] < 30]
    assert +pair_counts == Counter(
        [*unresolved_pairs, *combinations(range(220, 230), 2)]
    )
