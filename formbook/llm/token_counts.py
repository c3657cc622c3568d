"""Exact token counts from a two-tier lookup of pre-token lengths, without any shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from formbook.llm.arrays import HashTable, lengths_to_offsets
from formbook.llm.pretokens import Encoder
from formbook.llm.tasks import ColumnBatch, select_id_and_text, map_texts

_SAMPLED_CHARACTERS = 2000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**16,
    sample_size: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (doc_id, text).

    Counts match tokenizing the full text without added special tokens. The lengths of the
    ``table_size`` most frequent pre-tokens are broadcast in a hash table (24 bytes per entry).
    Misses are encoded on the worker, using its local cache. Frequencies are estimated from a sample
    of at most ``sample_size`` documents, which affects performance but never the counts.

    Null or empty texts have 0 bytes and 0 tokens. Rows are counted independently regardless of
    length, so duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    docs = select_id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    encoder = Encoder.from_file(tokenizer_path)
    broadcast_cache = sc.broadcast(
        build_token_count_cache(_sample_texts(docs, sample_size), encoder, table_size)
    )
    broadcast_encoder = sc.broadcast(encoder)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> ColumnBatch:
        pretokens, offsets = broadcast_encoder.value.split(chunk["text"])
        lengths = broadcast_cache.value.get(pretokens.keys)
        cache_misses = np.flatnonzero(lengths < 0)
        lengths[cache_misses] = broadcast_encoder.value.lengths(
            pretokens.take(cache_misses)
        )
        n_bytes = pc.binary_length(chunk["text"]).fill_null(0)
        return chunk["doc_id"], n_bytes, np.diff(lengths_to_offsets(lengths)[offsets])

    return map_texts(
        docs, count_chunk_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def build_token_count_cache(
    texts: pa.Array, encoder: Encoder, table_size: int
) -> HashTable:
    """Map the keys of the ``table_size`` most frequent pre-tokens in ``texts`` to token counts."""
    pretokens, _ = encoder.split(texts)
    _, first_indices, counts = np.unique(
        pretokens.keys, return_index=True, return_counts=True
    )
    most_frequent = pretokens.take(
        first_indices[np.argsort(-counts, kind="stable")[:table_size]]
    )
    return HashTable.of(most_frequent.keys, encoder.encode(most_frequent)[1])


def _sample_texts(docs: DataFrame, size: int) -> pa.Array:
    sampled = docs.sample(min(1.0, size / max(docs.count(), 1)), seed=0)
    excerpts = sampled.select(substring("text", 1, _SAMPLED_CHARACTERS))
    return pa.array([row[0] for row in excerpts.take(size)], pa.string())
