"""Compute vectorised per-text counts by flattening a batch of texts into character and word arrays."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class CharClass(IntEnum):
    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    NEWLINE = 5
    PAUSE = 6
    EXCLAMATION = 7
    SYMBOL = 8
    PUNCTUATION = 9
    OTHER = 10


_CATEGORY_TO_CLASS = {
    "Ll": CharClass.LOWER,
    **dict.fromkeys(["Lu", "Lt"], CharClass.UPPER),
    **dict.fromkeys(["Lm", "Lo", "Mn", "Mc", "Me"], CharClass.CASELESS),
    **dict.fromkeys(["Nd", "Nl", "No"], CharClass.DIGIT),
    **dict.fromkeys(["Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po"], CharClass.PUNCTUATION),
}
_CLASS_TO_CHARS = {
    CharClass.SPACE: " \t\v\f\r",
    CharClass.NEWLINE: "\n",
    CharClass.PAUSE: ".,;:",
    CharClass.EXCLAMATION: "!?",
    CharClass.SYMBOL: "#*$%&|<>",
}
_WINDOW_BYTES = 32
# 2**64 divided by the golden ratio, the standard multiplier for 64-bit Fibonacci hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def class_of_code_point() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    default = CharClass.OTHER
    table = np.frombuffer(
        bytearray(_CATEGORY_TO_CLASS.get(category, default) for category in categories),
        np.uint8,
    )
    for char_class, chars in _CLASS_TO_CHARS.items():
        table[code_points(chars)] = char_class
    return table


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``keys`` as consecutive ids from 0, in order of first occurrence."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into a single index array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def smallest_window_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over word-aligned 32-byte windows. Exact and most near duplicates share this hash."""
    padded = [
        b" %b%b" % (text, bytes(_WINDOW_BYTES))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    joined = b"".join(padded)
    starts = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, _WINDOW_BYTES, 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ uint64_view[starts + offset]
        ) * _GOLDEN_RATIO
    first_window_indices = starts.searchsorted(
        sizes_to_offsets(list(map(len, padded)))[:-1]
    )
    return pa.array(np.minimum.reduceat(hashes, first_window_indices).view(np.int64))


class Parts(NamedTuple):
    """Dictionary-encoded words or lines. ``owners`` holds each part's text index, and ``ids`` indexes ``values``."""

    owners: np.ndarray
    ids: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Parts":
        """Flatten the lists, dropping empty and whitespace-only entries."""
        encoded = pc.dictionary_encode(lists.flatten())
        is_blank = pc.or_(
            pc.equal(encoded.dictionary, ""), pc.ascii_is_space(encoded.dictionary)
        )
        ids = encoded.indices.to_numpy().astype(np.int64)
        non_blank = ~is_blank.to_numpy(zero_copy_only=False)[ids]
        return cls(
            pc.list_parent_indices(lists).to_numpy()[non_blank],
            ids[non_blank],
            encoded.dictionary,
        )

    def ids_within_text(self) -> np.ndarray:
        """Return an id for each part that identifies its distinct (text, value) pair."""
        return dense_ids(self.owners * len(self.values) + self.ids)


def _first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


class TextBatch:
    """Exact counts for a batch of non-null texts. Each count is an array with one entry per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self))

    def histograms(
        self, text_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * n_bins + bins, minlength=len(self) * n_bins
        ).reshape(len(self), n_bins)

    @cached_property
    def n_chars(self) -> np.ndarray:
        return pc.utf8_length(self.texts).to_numpy().astype(np.int64)

    @cached_property
    def class_counts(self) -> np.ndarray:
        classes = class_of_code_point().take(
            code_points("".join(self.texts.to_pylist()))
        )
        return self.histograms(
            np.repeat(np.arange(len(self)), self.n_chars), classes, len(CharClass)
        )

    @property
    def word_chars(self) -> np.ndarray:
        return (
            self.n_chars
            - self.class_counts[:, CharClass.SPACE]
            - self.class_counts[:, CharClass.NEWLINE]
        )

    @cached_property
    def words(self) -> Parts:
        return Parts.of(pc.ascii_split_whitespace(self.texts))

    @cached_property
    def lines(self) -> Parts:
        return Parts.of(pc.split_pattern(self.texts, "\n"))

    @cached_property
    def _word_ids(self) -> np.ndarray:
        return self.words.ids_within_text()

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._per_text(self.words.owners)

    @property
    def n_distinct_words(self) -> np.ndarray:
        return self._per_text(self.words.owners[_first_occurrence_mask(self._word_ids)])

    @property
    def n_doubled_words(self) -> np.ndarray:
        """The number of words equal to the immediately preceding word."""
        return self._per_text(self.words.owners[1:][np.diff(self._word_ids) == 0])

    def n_words_up_to(self, max_length: int) -> np.ndarray:
        is_short = pc.utf8_length(self.words.values).to_numpy() <= max_length
        return self._per_text(self.words.owners[is_short[self.words.ids]])

    @property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return self._per_text(self.lines.owners)

    @property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        return self._per_text(
            self.lines.owners[~_first_occurrence_mask(self.lines.ids_within_text())]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by a word trigram that repeats in the text, including its first occurrence."""
        ids = self._word_ids
        text_indices = self.words.owners
        is_dup = np.bincount(ids)[ids] > 1
        starts = np.flatnonzero(
            (text_indices[:-2] == text_indices[2:])
            & is_dup[:-2]
            & is_dup[1:-1]
            & is_dup[2:]
        )
        trigram_ids = dense_ids(
            dense_ids(ids[starts] * len(ids) + ids[starts + 1]) * len(ids)
            + ids[starts + 2]
        )
        repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        covered = np.zeros(len(ids), bool)
        covered[repeated_starts[:, None] + np.arange(3)] = True
        return self._per_text(text_indices[covered])
