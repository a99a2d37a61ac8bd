"""Document-level text statistics for quality filtering in any whitespace-delimited language."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from flatmart.llm.support.arrays import Ragged, parent_row_indices
from flatmart.llm.support.batches import map_slices
from flatmart.llm.support.words import (
    code_points,
    map_characters,
    shingles,
    word_hashes,
    word_starts,
)

STATISTICS = (
    "words",
    "words_per_line",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "letterless_word_share",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)

_CHAR_CLASSES = _SPACE, _LINE_BREAK, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = (
    range(7)
)

# Common sentence punctuation. Any other visible non-alphanumeric character counts as a symbol.
_SENTENCE_MARKS = ".,;:?'\"()-–—‘’“”«»¿。，、"

# Maximum short-word length (typical of function words in most languages) and phrase n-gram size.
_SHORT_WORD = 3
_PHRASE_WORDS = 5


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` as a struct. Fields are never null, and are 0 for null or empty text.

    Character ratios exclude whitespace, and `upper_case_share` is relative to the letter count.
    """
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return map_slices(text, _compute_statistics, f"struct<{fields}>")


def _kind(char: str) -> int:
    if char.isspace():
        return _LINE_BREAK if char == "\n" else _SPACE
    category = unicodedata.category(char)[0]
    if category in "LM":
        return _UPPER if char.isupper() else _LOWER
    if category == "N":
        return _DIGIT
    return _PUNCTUATION if char in _SENTENCE_MARKS else _SYMBOL


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    chars = code_points(texts)
    char_classes = map_characters(chars.values, _kind, np.uint8)
    bins = parent_row_indices(chars.lengths) * len(_CHAR_CLASSES) + char_classes
    counts = (
        np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    num_visible = counts[_LOWER:].sum(axis=0)
    num_letters = counts[_LOWER] + counts[_UPPER]

    in_word = char_classes >= _LOWER
    starts = word_starts(chars, in_word)
    word_lengths = np.add.reduceat(in_word, starts.values, dtype=np.int32)
    has_letter = np.logical_or.reduceat(
        in_word & (char_classes <= _UPPER), starts.values
    )
    words = word_hashes(chars)
    distinct, frequencies = words.tally()

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(ngrams: Ragged) -> np.ndarray:
        return safe_ratio(ngrams.lengths - ngrams.tally()[0].lengths, ngrams.lengths)

    stats = {
        "words": words.lengths,
        "words_per_line": safe_ratio(words.lengths, counts[_LINE_BREAK] + 1),
        "mean_word_length": safe_ratio(num_visible, words.lengths),
        "longest_word": starts.holding(word_lengths).reduce(np.maximum),
        "short_word_share": safe_ratio(
            starts.places(word_lengths <= _SHORT_WORD).lengths, words.lengths
        ),
        "letterless_word_share": safe_ratio(
            starts.places(~has_letter).lengths, words.lengths
        ),
        "letter_share": safe_ratio(num_letters, num_visible),
        "upper_case_share": safe_ratio(counts[_UPPER], num_letters),
        "digit_share": safe_ratio(counts[_DIGIT], num_visible),
        "punctuation_share": safe_ratio(counts[_PUNCTUATION], num_visible),
        "symbol_share": safe_ratio(counts[_SYMBOL], num_visible),
        "top_word_share": safe_ratio(
            distinct.holding(frequencies).reduce(np.maximum), words.lengths
        ),
        "repeated_word_share": safe_ratio(
            words.lengths - distinct.lengths, words.lengths
        ),
        "repeated_pair_share": duplicate_ratio(shingles(words, 2)),
        "repeated_phrase_share": duplicate_ratio(shingles(words, _PHRASE_WORDS)),
    }
    columns = [stats[name].astype(float) for name in STATISTICS]
    return pa.StructArray.from_arrays(columns, STATISTICS)
