"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is the product of its letters' vectors,
each rotated by its position. A text's profile is the sum of its n-grams, and a language's prototype
is the sum of its texts' profiles. Prediction picks the prototype with the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from formbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
)
from formbook.llm.bit_counts import count_bits
from formbook.llm.tasks import (
    Batches,
    ColumnBatch,
    map_batches,
    prepare_workers,
    text_chunks,
)
from formbook.llm.texts import (
    CHUNK_BYTES,
    ROW_BITS,
    all_characters,
    caseless_codes,
    chunk_offsets,
    flatten_code_points,
)
from formbook.runtime import checkpoint_and_count

UNDETERMINED = "und"
# Keeps the prototypes, which are broadcast to every executor, in the megabyte range.
MAX_LANGUAGES = 4096

_NGRAM_SIZE = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, in alphabetical order."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageProfiles":
        """Fit language prototypes on the labelled rows of ``docs`` (text, lang).

        Each task emits one partial sum per language, so a dominant language doesn't cause skew.
        """
        labelled = docs.selectExpr(
            "string(text) AS text", "string(lang) AS lang"
        ).dropna()

        def sum_by_language(batches: Batches) -> Iterator[ColumnBatch]:
            sums = defaultdict(float)
            for chunk in text_chunks(batches):
                labels = chunk["lang"].dictionary_encode()
                chunk_sums = _sum_profiles(
                    chunk["text"], labels.indices.to_numpy(), dimensions
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), chunk_sums, strict=True
                ):
                    sums[language] += vector
            for language, vector in sums.items():
                yield [language] * dimensions, np.arange(dimensions), vector

        partial_sums = map_batches(
            labelled, sum_by_language, "lang string, axis int, value double"
        )
        sums, n_rows = checkpoint_and_count(
            partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
        )
        if n_rows > MAX_LANGUAGES * dimensions:
            raise ValueError(
                f"The column lang holds more than {MAX_LANGUAGES} different values."
            )
        table = sums.toArrow().sort_by([("lang", "ascending"), ("axis", "ascending")])
        prototypes = _l2_normalize(table["value"].to_numpy().reshape(-1, dimensions))
        return cls(table["lang"].unique().to_pylist(), prototypes.astype(np.float32))

    @property
    def chance_score(self) -> float:
        """Cosine similarity rarely reached by chance: three standard deviations above zero."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its cosine similarity ``score`` (0 to 1).

        Texts are never truncated. Null texts and texts without letters return ``und`` with score 0,
        as do all texts if the model has no languages. Ties are broken alphabetically. The
        prediction depends only on the text, not on other columns or rows.
        """
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            chunk_bounds = pairwise(chunk_offsets(texts, CHUNK_BYTES))
            return pa.concat_arrays(
                [model.value._nearest(texts[start:end]) for start, end in chunk_bounds]
            )

        return nearest_language(text.cast("string"))

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = _sum_profiles(texts, np.arange(len(texts)), self.prototypes.shape[1])
        # Append a column for "undetermined", which is selected only for all-zero profiles.
        fallback = np.where(profiles.any(axis=1), -np.inf, np.inf)
        similarities = np.column_stack(
            [_l2_normalize(profiles) @ self.prototypes.T, fallback]
        )
        best_scores = similarities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        scores = np.where(np.isfinite(best_scores), best_scores.clip(0, 1), 0)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def _sum_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles by group id.

    Each n-gram is weighted by the rounded square root of its count in a text, so a heavily repeated
    word can't dominate. Integer weights also make the result independent of summation order.
    """
    ngrams = _Ngrams.of(texts)
    ngram_groups = group_ids.astype(np.uint16)[ngrams.rows]
    order = ngram_groups.argsort(kind="stable")
    ngram_groups = ngram_groups[order]
    ngram_ids = ngrams.numbers[order]
    run_offsets = find_run_offsets(ngram_groups, ngram_ids)
    weights = np.diff(
        lengths_to_offsets(np.rint(np.sqrt(ngrams.counts[order])).astype(np.int64))[
            run_offsets
        ]
    )
    ngram_groups = ngram_groups[run_offsets[:-1]]
    ngram_ids = ngram_ids[run_offsets[:-1]]
    n_groups = group_ids.max() + 1
    negative_counts = count_bits(
        _bind_ngrams(ngrams.letters, dimensions),
        ngram_ids,
        weights,
        ngram_groups,
        n_groups,
    )
    return (
        np.bincount(ngram_groups, weights, n_groups)[:, None]
        - 2.0 * negative_counts[:, :dimensions]
    )


class _Ngrams(NamedTuple):
    """Sparse n-gram counts per text, sorted by n-gram id (``numbers``).

    The n-gram ``letters[numbers[i]]`` occurs ``counts[i]`` times in text ``rows[i]``.
    """

    letters: np.ndarray
    numbers: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Ngrams":
        """Count n-grams per text. Letters are dense-ranked because narrow keys sort much faster."""
        codes, rows = _encode_letters(texts)
        is_present = np.bincount(codes) > 0
        bits = int(is_present.sum()).bit_length()
        shifts = [ROW_BITS + bits * position for position in range(_NGRAM_SIZE)]
        key_type = np.min_scalar_type((1 << shifts[-1] + bits) - 1)
        ranks = lengths_to_offsets(is_present).astype(key_type)[codes]

        n_windows = max(len(codes) - _NGRAM_SIZE + 1, 0)
        keys = rows[:n_windows].astype(key_type)
        for position, shift in enumerate(shifts):
            keys |= ranks[position : position + n_windows] << shift
        keys = np.sort(keys[rows[:n_windows] == rows[_NGRAM_SIZE - 1 :]])
        key_offsets = find_run_offsets(keys)
        keys = keys[key_offsets[:-1]]
        ngram_offsets = find_run_offsets(keys >> ROW_BITS)
        letter_ranks = np.column_stack(
            [keys[ngram_offsets[:-1]] >> shift & (1 << bits) - 1 for shift in shifts]
        )
        letters = np.flatnonzero(is_present)[letter_ranks]
        ngram_ids = lengths_to_segment_ids(np.diff(ngram_offsets))
        return cls(letters, ngram_ids, keys & (1 << ROW_BITS) - 1, np.diff(key_offsets))


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's code and row index, collapsing each run of non-letters to one code 0."""
    code_points, offsets = flatten_code_points(texts)
    codes = _letter_codes()[code_points]
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    rows = np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(offsets))
    return codes[keep_mask], rows[keep_mask]


def _bind_ngrams(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind the letter vectors of each n-gram. A set bit encodes -1, so the product is an XOR."""
    word_indices = np.arange(-(-dimensions // 64))
    vectors = np.zeros((len(letters), len(word_indices)), np.uint64)
    for position, codes in enumerate(letters.T):
        vectors ^= np.roll(
            mix64(codes[:, None] * len(word_indices) + word_indices), position, axis=1
        )
    return vectors


@cache
def _letter_codes() -> np.ndarray:
    return caseless_codes() * np.strings.isalpha(all_characters())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
