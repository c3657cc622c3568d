"""Check token counts and sequence packing against the tokenizer libraries run on whole texts."""

import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formbook.llm import pretokens, queries
from formbook.llm.packing import (
    pack_documents,
    pack_pieces,
    pack_sum_of_squares,
    build_training_sequences,
)
from formbook.llm.pretokens import Encoder, resolve_tokenizer_path
from formbook.llm.token_counts import count_tokens
from formbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
)

PIECES = queries.COUNTING_VOCABULARY
BYTES = queries.PACKING_VOCABULARY
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (None, "no id"),
]
FRAGMENTS = [*"ab.'1é漢😀 \n\r\t\xa0\x85\u2003▁\0", "  ", "'s", "the"]
FRAGMENTS += ["<|", "|>", "<|endoftext|>"]


@cache
def library(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder.from_file(resolve_tokenizer_path(name))


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*library(BYTES)(text), 0]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            pieces.append((doc_id, piece_index, start, end - start, checksum))
    return sort_rows(pieces)


def assert_contiguous_offsets(packed_pdf, capacity: int) -> None:
    for _, sequence in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert (
            sequence.length.cumsum() - sequence.length
        ).tolist() == sequence.offset.tolist()
        assert sequence.length.sum() <= capacity


@pytest.mark.parametrize("name", [PIECES, BYTES, "word_bpe_49k.json"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_pretoken_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = encoder(name).ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(library(name), texts)
    )


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHED_PRETOKENS", 64)
    small_cache_encoder = Encoder.from_file(resolve_tokenizer_path(PIECES))
    for seed in range(10):
        text = prose(seed, 20 * seed)
        assert small_cache_encoder.ids(pa.array([text]))[0].tolist() == library(PIECES)(
            text
        )


@pytest.mark.parametrize(
    ("name", "table_size"), [(PIECES, 0), (PIECES, 100), (BYTES, 2**16)]
)
def test_token_counts_are_exact_for_any_lookup_table_size(spark, name, table_size):
    rows = [*EDGE_CASE_ROWS, (30, prose(1, 120_000)), (31, "z" * 5000)]
    counts = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(name), table_size
    )
    expected = [
        (i, len((text or "").encode()), len(library(name)(text))) for i, text in rows
    ]
    assert collect_sorted_tuples(counts) == sort_rows(expected)


def test_counts_sample_tokens_without_a_shuffle(spark, sample_dir):
    counts = queries.token_counts(spark, sample_dir)
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected_counts = {
        doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, n_tokens, n_tokens > 4096)
        for doc_id, n_tokens in expected_counts.items()
    ]
    assert collect_sorted_tuples(counts.drop("n_bytes")) == sort_rows(expected)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), resolve_tokenizer_path(PIECES)).isEmpty()
    assert pack_documents(documents(spark, []), resolve_tokenizer_path(BYTES)).isEmpty()


@given(st.lists(st.integers(1, 12), min_size=1, max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def compute_cost(gaps: dict[int, int], bin_id: int, length: int) -> int:
        updated_gaps = gaps | {bin_id: gaps.get(bin_id, 12) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    gaps = {}
    for length, chosen_bin, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 12), strict=True
    ):
        candidate_bins = [
            len(gaps),
            *(bin_id for bin_id, gap in gaps.items() if gap >= length),
        ]
        assert chosen_bin in candidate_bins
        assert compute_cost(gaps, chosen_bin, length) == min(
            compute_cost(gaps, bin_id, length) for bin_id in candidate_bins
        )
        assert offset == 12 - gaps.get(chosen_bin, 12)
        gaps[chosen_bin] = 12 - offset - length


def test_splits_and_packs_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, prose(1, 30_000)),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    packed = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(BYTES), capacity=64
    )
    assert collect_sorted_tuples(
        packed.drop("sequence_id", "offset")
    ) == expected_pieces(rows, 64)
    assert_contiguous_offsets(packed.toPandas(), 64)


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    packed = queries.sequence_packing(spark, sample_dir)
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_sorted_tuples(
        packed.drop("sequence_id", "offset")
    ) == expected_pieces(rows, 2048)
    packed_pdf = packed.toPandas()
    assert_contiguous_offsets(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= 1.02 * packed_pdf.length.sum() / 2048


def test_sharded_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(5000).selectExpr(
        "id", "pmod(xxhash64(id, 1), 60) + 1 AS length"
    )
    packed_a, packed_b = (
        pack_pieces(pieces.repartition(n), 100, shard_size=1000) for n in (2, 7)
    )
    assert collect_sorted_tuples(packed_a) == collect_sorted_tuples(packed_b)
    packed_pdf = packed_a.toPandas()
    assert_contiguous_offsets(packed_pdf, 100)
    assert packed_pdf.sequence_id.nunique() <= 1.02 * packed_pdf.length.sum() / 100


def test_training_sequences_round_trip_document_tokens(spark):
    rows = [*EDGE_CASE_ROWS, *((30 + n, prose(n, n)) for n in range(20))]
    actual = []
    for row in build_training_sequences(
        documents(spark, rows), resolve_tokenizer_path(BYTES), 128
    ).collect():
        parts = [row.ids[a:b] for a, b in pairwise([*row.offsets, len(row.ids)])]
        actual += zip(row.doc_ids, parts, strict=True)
    assert sort_rows(actual) == sort_rows(
        (i, [*library(BYTES)(text), 0]) for i, text in rows
    )
