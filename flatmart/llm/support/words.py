"""Vectorised character mapping, word tokenisation and shingling for batches of text."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)

_ASCII = 128


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text. Nulls become empty rows."""
    concatenated = Ragged.of_bytes(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged(
        np.frombuffer(concatenated.encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


def map_characters(
    chars: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through `func`, using a lookup table to avoid repeated calls."""
    alphabet = [*range(_ASCII), *np.unique(chars[chars >= _ASCII]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup.take(chars)


def word_starts(chars: Ragged, in_word: np.ndarray) -> Ragged:
    """Return the flat start index of each run of `in_word` characters, grouped by text."""
    follows_boundary = chars.borders()
    follows_boundary[1:] |= ~in_word
    return chars.places(in_word & follows_boundary[:-1])


def word_hashes(chars: Ragged, skip_punctuation: bool = False) -> Ragged:
    """Compute a case-insensitive 64-bit hash of each word.

    Words are split on whitespace or, with `skip_punctuation`, on all but letters, marks and digits.
    """

    def fold_char(char: str) -> int:
        is_punctuation = skip_punctuation and unicodedata.category(char)[0] not in "LMN"
        return 0 if is_punctuation or char.isspace() else ord(char.lower()[0]) + 1

    codes = map_characters(chars.values, fold_char, np.uint64)
    starts = word_starts(chars, codes != 0)

    # Use one polynomial hash across all texts, then rescale each word to be position-independent.
    num_chars = len(codes)
    powers = np.cumprod(np.full(num_chars + 1, GOLDEN_RATIO_64, np.uint64))
    codes *= powers[:num_chars]
    sums = np.add.reduceat(codes, starts.values) * powers[num_chars - starts.values]
    return starts.holding(mix64(sums * pow(GOLDEN_RATIO_64, -num_chars, 1 << 64)))


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words. Shorter texts yield one shingle, or none if empty."""
    lengths = words.lengths
    offsets = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.values
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged.cut(window_hashes(padded, width), offsets[:-1], shingle_counts)


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the row-wise intersection sizes. Values must be unique within each row."""
    intersections = (
        np.intersect1d(a, b, assume_unique=True) for a, b in zip(left, right)
    )
    return np.fromiter(map(len, intersections), np.int64, len(left))
