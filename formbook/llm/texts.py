"""Flatten a text column into one array of bytes, words or characters. Nulls are treated as empty."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.arrays import lengths_to_offsets, find_run_offsets, hash_spans

CHUNK_BYTES = 2**19
# A row's index within its chunk fits in this many bits, so it can share a sort key with a hash.
ROW_BITS = 11


class Words(NamedTuple):
    """Words as byte ranges of ``data``.

    ``borders`` holds the text boundaries as byte offsets, and ``offsets`` as word offsets.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Hash each word, lowercasing A-Z first if ``lower`` is set."""
        data = self.data
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        return hash_spans(data, self.starts, self.ends)


def chunk_offsets(texts: pa.Array, chunk_bytes: int) -> np.ndarray:
    """Return the row offsets of chunks that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    min_size = (chunk_bytes >> ROW_BITS) + 1
    return find_run_offsets(
        lengths_to_offsets(np.maximum(sizes, min_size))[:-1] // chunk_bytes
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and the offsets of its rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the flattened code points and offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(np.array([len(text) for text in padded]))


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of true values, split at ``boundaries``."""
    before = np.concatenate([[False], mask])
    after = np.concatenate([mask, [False]])
    is_boundary = before != after
    is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, text_offsets = flatten_bytes(texts)
    starts, ends = find_true_runs((data != 32) & (data - np.uint8(9) > 4), text_offsets)
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def caseless_codes() -> np.ndarray:
    """Map each code point to a non-zero 16-bit lowercase code. Supplementary planes wrap around."""
    codes = np.arange(sys.maxunicode + 1)
    uppercase_codes = np.flatnonzero(np.strings.isupper(all_characters()))
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return ((codes - 1) % 0xFFFF + 1).astype(np.uint16)
