"""Text templating: replace numbers, names and units with typed placeholders, keeping the values."""

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formbook.llm.arrays import (
    HashTable,
    mix64,
    lengths_to_offsets,
    find_run_offsets,
    segment_sums,
    hash_spans,
    hash_windows,
    find_window_starts,
)
from formbook.llm.texts import all_characters, caseless_codes, flatten_code_points


class WordKind(IntEnum):
    """Word category. The first three are slot types, stored in the low two bits of a slot value."""

    NUMBER = 1
    NAME = 2
    UNIT = 3
    PRONOUN = 4
    FUNCTION_WORD = 5
    WORD = 6


# English words by kind. Function words are never classified as names (when capitalised) or units
# (after a number). Pronouns vary with names, so they all map to the same symbol.
_VOCABULARY = {
    WordKind.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen half
    """,
    WordKind.PRONOUN: "he her hers herself him himself his she",
    WordKind.FUNCTION_WORD: """
        a after all an and are as at before but by each every for from how if in is it less more of
        on or per so than that the their then there these they this to was were what when where
        which while who why with
    """,
}
# Common units of length, mass, volume, time, money, etc. Each also matches with a plural "s".
_UNITS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
    foot feet yard mile mg kg gram kilogram ounce pound ton tonne ml liter litre pint gallon second
    minute hour day week month year cent dollar euro yen rupee degree percent mph watt volt
"""

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = 0, 1, 2, 4
# Kana and Chinese characters are written without spaces, so each is treated as a word.
_IDEOGRAPHS = slice(0x3040, 0xA000)
_MIN_PLAIN_WORDS = 3


class Windows(NamedTuple):
    """Fixed-width sliding windows of symbols, where a symbol is a word or a placeholder.

    Window ``i`` starts at symbol ``starts[i]``. ``slots`` holds each symbol's value (0 unless it is
    a placeholder), and ``words`` holds the symbol boundaries as word offsets within the chunk.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    words: np.ndarray


class Wording(NamedTuple):
    """A batch of texts tokenized into words, ignoring case and punctuation between words."""

    values: np.ndarray
    kinds: np.ndarray
    # Whether exactly one character separates a word from the previous word.
    adjoins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Wording":
        """Tokenize and classify. Unknown words are units after a number, else names if capitalised."""
        code_points, text_offsets = flatten_code_points(texts)
        classes, starts, ends, hashes = _tokenize(code_points)
        adjoins = starts - np.concatenate([[-2], ends])[:-1] == 1
        kinds = _build_vocabulary_table().get(hashes)
        kinds[classes == _DIGIT] = WordKind.NUMBER
        kinds[(kinds < 0) & adjoins & np.roll(kinds == WordKind.NUMBER, 1)] = (
            WordKind.UNIT
        )
        kinds[(kinds < 0) & _uppercase_mask()[code_points[starts]]] = WordKind.NAME
        kinds[kinds < 0] = WordKind.WORD
        return cls(hashes, kinds, adjoins, np.searchsorted(starts, text_offsets))

    def literal_windows(self, width: int) -> Windows:
        """Return case-insensitive windows of ``width`` words, without placeholders."""
        starts, rows = find_window_starts(self.offsets, width)
        slots = np.zeros(len(self.values), np.int64)
        word_offsets = np.arange(len(self.values) + 1)
        return Windows(
            hash_windows(self.values, width)[starts], rows, starts, slots, word_offsets
        )

    def template_windows(self, width: int) -> Windows:
        """Return windows with at least one placeholder and ``_MIN_PLAIN_WORDS`` plain words.

        A multi-word name such as "Mary Ann" fills a single placeholder, just like "Tom".
        """
        same_kind = self.kinds == np.roll(self.kinds, 1)
        is_continuation = self.adjoins & same_kind & (self.kinds <= WordKind.NAME)
        word_offsets = np.append(np.flatnonzero(~is_continuation), len(is_continuation))
        kinds = self.kinds[word_offsets[:-1]]
        values = segment_sums(self.values, word_offsets)
        is_plain = kinds > WordKind.PRONOUN
        symbols = np.where(is_plain, values, mix64(np.arange(max(WordKind) + 1))[kinds])
        slots = np.where(kinds <= WordKind.UNIT, values.view(np.int64) << 2 | kinds, 0)

        starts, rows = find_window_starts(
            np.searchsorted(word_offsets, self.offsets), width
        )
        plain_prefix_sums = lengths_to_offsets(is_plain)
        plain_counts = plain_prefix_sums[starts + width] - plain_prefix_sums[starts]
        is_template = (plain_counts >= _MIN_PLAIN_WORDS) & (plain_counts < width)
        starts = starts[is_template]
        rows = rows[is_template]
        return Windows(
            hash_windows(symbols, width)[starts], rows, starts, slots, word_offsets
        )


def _tokenize(code_points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the class, start, end and hash of each run of letters or number (e.g. 1,200.5)."""
    classes = _character_classes()[code_points]
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[between_digits[np.isin(code_points[between_digits], list(b".,/:"))]] = (
        _DIGIT
    )
    classes[1::2] += classes[1::2] == _IDEOGRAPH
    run_offsets = find_run_offsets(classes)
    token_runs = np.flatnonzero(classes[run_offsets[:-1]] != _OTHER)
    starts = run_offsets[token_runs]
    ends = run_offsets[token_runs + 1]
    return (
        classes[starts],
        starts,
        ends,
        hash_spans(caseless_codes()[code_points], starts, ends),
    )


@cache
def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    classes[np.strings.isalpha(all_characters())] = _LETTER
    classes[np.strings.isdecimal(all_characters())] = _DIGIT
    classes[_IDEOGRAPHS][classes[_IDEOGRAPHS] == _LETTER] = _IDEOGRAPH
    return classes


@cache
def _uppercase_mask() -> np.ndarray:
    return np.strings.isupper(all_characters())


@cache
def _build_vocabulary_table() -> HashTable:
    kinds = {
        word: kind for kind, words in _VOCABULARY.items() for word in words.split()
    }
    kinds |= {
        unit + suffix: WordKind.UNIT for unit in _UNITS.split() for suffix in ("", "s")
    }
    *_, hashes = _tokenize(flatten_code_points(pa.array(list(kinds)))[0])
    return HashTable.of(hashes, np.array(list(kinds.values())))
