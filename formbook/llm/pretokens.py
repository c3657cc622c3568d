"""Tokenization with a pre-token cache, so each distinct word is encoded once per worker.

Text is split before each space or newline that follows a visible character. No token spans such a
boundary, so concatenating the token ids of the parts gives exactly the ids of the whole text.
"""

import os
import re
from array import array
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formbook.llm.arrays import HashTable, lengths_to_offsets, concat_ranges, hash_spans
from formbook.llm.texts import flatten_bytes

_CACHED_PRETOKENS = 2**21
_CACHED_IDS = 2**23

# SentencePiece represents a space with this character and treats the two as equivalent.
_PIECE_BLANK = "▁"
# The last two UTF-8 bytes of the non-ASCII characters that may merge with a following space.
_BLANK_ENDINGS = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char in ("\u180e", _PIECE_BLANK)
]
_PROBE = "One of the  tests, isn't it?\nIn 1984 a café \n\n  closed in the end "


class Pretokens(NamedTuple):
    """Pre-tokens as byte ranges of ``data``. A text's first pre-token has a separate cache key."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opening: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray) -> "Pretokens":
        return Pretokens(self.data, *(column[indices] for column in self[1:]))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class _SentencePieceBackend:
    """Backend for ``.model`` files. ``encode`` returns flattened token ids and per-text counts."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        vocab_text = "\0".join(pieces).replace(_PIECE_BLANK, " ")
        self.separators = [
            byte for byte in b" \n" if not re.search(f"[^\0- ]{chr(byte)}", vocab_text)
        ]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._model.encode(texts, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.fromiter(map(len, encoded), np.int64)


class _HuggingFaceBackend:
    """Backend for ``.json`` files. ``encode`` returns flattened token ids and per-text counts.

    Call overhead exceeds the cost of encoding a word, so words are batched into one text, each
    followed by a special delimiter token. The delimiter contains a split boundary, so it can't
    occur within a pre-token.
    """

    separators = b" \n"
    _DIVIDER = "<| |>"
    _WORDS_PER_TEXT = 64

    def __init__(self, model_bytes: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.add_special_tokens([self._DIVIDER])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [
            self._DIVIDER.join([*batch, ""])
            for batch in batched(texts, self._WORDS_PER_TEXT)
        ]
        encoded = self._model.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), np.uint32
        )
        is_delimiter = ids == self._model.token_to_id(self._DIVIDER)
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1


class Encoder:
    """A tokenizer with a pre-token cache that is cleared when full.

    Only the tokenizer model is pickled. When an encoder is broadcast, each Python worker populates
    its own cache and reuses it across tasks.
    """

    def __init__(self, model_bytes: bytes, is_sentencepiece: bool):
        self._source = model_bytes, is_sentencepiece
        self._tokenizer = (
            _SentencePieceBackend if is_sentencepiece else _HuggingFaceBackend
        )(model_bytes)
        self._places = HashTable(0, np.int64)
        self._ids = array("I")

    def __reduce__(self):
        return Encoder, self._source

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
        encoder = cls(Path(path).read_bytes(), path.endswith(".model"))
        probe_ids, _ = encoder.encode(encoder.split(pa.array([_PROBE]))[0])
        if not np.array_equal(probe_ids, encoder._tokenizer.encode([_PROBE])[0]):
            raise ValueError(f"{path} doesn't tokenize word by word.")
        return encoder

    def split(self, texts: pa.Array) -> tuple[Pretokens, np.ndarray]:
        """Split ``texts`` into pre-tokens and return them with per-text offsets."""
        data, byte_offsets = flatten_bytes(texts)
        is_separator = np.zeros(len(data), bool)
        for separator in self._tokenizer.separators:
            is_separator |= data == separator
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] & (data[:-1] > 32)
        non_ascii = np.flatnonzero(is_boundary[1:] & (data > 127))
        is_boundary[non_ascii + 1] = ~np.isin(
            data[non_ascii - 1].astype(int) << 8 | data[non_ascii], _BLANK_ENDINGS
        )
        is_boundary[byte_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:]
        offsets = np.searchsorted(boundaries, byte_offsets)
        is_first = np.zeros(len(starts), bool)
        is_first[offsets[offsets < len(starts)]] = True
        keys = hash_spans(data, starts, ends) + is_first
        return Pretokens(data, starts, ends, is_first, keys), offsets

    def encode(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and each pre-token's token count, bypassing the cache.

        Tokenizers treat the start of a text specially, so non-initial pre-tokens are encoded with a
        one-letter dummy prefix, whose ids are then dropped.
        """
        data = pretokens.data.tobytes()
        is_first = pretokens.opening
        spans = zip(
            pretokens.starts.tolist(), pretokens.ends.tolist(), is_first.tolist()
        )
        texts = [
            ("" if first else "a") + data[start:end].decode()
            for start, end, first in spans
        ]
        ids, lengths = self._tokenizer.encode(["a", *texts])
        prefix_lengths = np.where(is_first, 0, lengths[0])
        starts = lengths_to_offsets(lengths)[1:-1] + prefix_lengths
        lengths = lengths[1:] - prefix_lengths
        return ids[concat_ranges(starts, lengths)], lengths

    def lengths(self, pretokens: Pretokens) -> np.ndarray:
        """Return each pre-token's token count, using the cache."""
        return self._cached(pretokens)[1]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets, using the cache."""
        pretokens, offsets = self.split(texts)
        starts, lengths = self._cached(pretokens)
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[offsets]

    def _cached(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding and caching any misses."""
        keys = pretokens.keys
        if len(keys) > self._places.room or len(self._ids) > _CACHED_IDS:
            self._places = HashTable(max(_CACHED_PRETOKENS, len(keys)), np.int64)
            self._ids = array("I")
        entries = self._places.get(keys)
        misses = np.flatnonzero(entries < 0)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        ids, lengths = self.encode(pretokens.take(misses[first_idx]))
        new_entries = (
            len(self._ids) + lengths_to_offsets(lengths)[:-1]
        ) << 32 | lengths
        self._ids.frombytes(ids.tobytes())
        self._places.add(new_keys, new_entries)
        entries[misses] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF
