"""Removal of lines that many documents share, such as menus, footers and licence notices."""

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    split,
    struct,
)

from formbook.llm.arrays import lengths_to_segment_ids
from formbook.llm.bloom import broadcast_bloom_filter
from formbook.llm.tasks import (
    ROW_KEY,
    ColumnBatch,
    select_id_and_text,
    map_texts,
    with_original,
    with_text_hash,
)
from formbook.operators.joins import attach, attach_to_wide
from formbook.runtime import pin, checkpoint_result


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep_first: bool = False
) -> DataFrame:
    """Remove lines that are repeated across ``docs`` (doc_id, text).

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped``
    and the whole input row as ``original``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is dropped if
    its key has at least ``min_length`` characters and occurs in at least ``min_docs`` documents.
    With ``keep_first``, the key's first occurrence in the document with the lowest id is kept.

    One pass builds two Bloom filters, for keys seen once and keys seen twice. Only keys that match
    the second filter are shuffled, as SHA-256 digests, for an exact count.

    A null or empty text counts as one empty line and is returned as an empty string. Every row is
    treated as a document, including duplicates and rows with a null id, which sorts first.
    Identical rows get identical results. Texts may have any length. Empty input returns no rows.
    """
    if min_docs < 2:
        raise ValueError("A repeated line occurs in at least two documents.")
    lines_to_drop = checkpoint_result(
        docs.sparkSession,
        lambda: _find_lines_to_drop(
            _find_candidate_lines(select_id_and_text(docs), min_length),
            min_docs,
            keep_first,
        ),
    )
    joined = attach_to_wide(with_original(docs), lines_to_drop, ROW_KEY)
    lines = split(coalesce("text", lit("")), "\n")
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return joined.withColumn("lines", lines).selectExpr(
        "doc_id",
        f"if(dropped IS NULL, coalesce(text, ''), array_join({kept_lines_sql}, '\\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        "original",
    )


def _find_candidate_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per document and key that may occur in another document, with line numbers."""

    def hash_lines(texts: pa.Array) -> np.ndarray:
        return _hash_keys(
            [key for keys in _index_lines_by_key(texts, min_length) for key in keys]
        )

    seen_twice = broadcast_bloom_filter(docs, hash_lines, twice=True, spread=0.25)

    def find_candidates(batch: pa.RecordBatch) -> ColumnBatch:
        lines_by_key = _index_lines_by_key(batch["text"], min_length)
        keys = [key for lines in lines_by_key for key in lines]
        hits = seen_twice.value.suspects(_hash_keys(keys))
        rows = lengths_to_segment_ids(np.array([len(lines) for lines in lines_by_key]))[
            hits
        ]
        return (
            batch["doc_id"].take(rows),
            batch["text_hash"].take(rows),
            [hashlib.sha256(keys[i]).digest() for i in hits],
            [lines_by_key[row][keys[i]] for row, i in zip(rows, hits, strict=True)],
        )

    schema = "doc_id long, text_hash long, key binary, numbers array<int>"
    return pin(map_texts(with_text_hash(docs), find_candidates, schema))


def _find_lines_to_drop(
    candidates: DataFrame, min_docs: int, keep_first: bool
) -> DataFrame:
    """Return the line numbers to remove from each affected document, as ``dropped``."""
    row_key = struct(*ROW_KEY)
    counts = candidates.groupBy("key").agg(
        count("*").alias("n"), F.min(row_key).alias("first")
    )
    repeated_keys = counts.filter(col("n") >= min_docs).select(
        "key", *["first"] * keep_first
    )
    lines = attach(candidates, repeated_keys, ["key"], "inner")
    lines = lines.select("*", posexplode("numbers").alias("occurrence", "number"))
    if keep_first:
        lines = lines.filter(
            (col("occurrence") > 0) | ~row_key.eqNullSafe(col("first"))
        )
    return lines.groupBy(*ROW_KEY).agg(collect_set("number").alias("dropped"))


def _index_lines_by_key(
    texts: pa.Array, min_length: int
) -> list[dict[bytes, list[int]]]:
    """Map keys to line numbers for each text. Uses bytes so strip and lower affect only ASCII."""
    lines_by_key = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines_by_key.append(lines := {})
        for line_number, line in enumerate((text or b"").lower().split(b"\n")):
            key = line.strip()
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                lines.setdefault(key, []).append(line_number)
    return lines_by_key


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)
