"""A Bloom filter with distributed construction and vectorised lookups."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# The filter has 2 ** n 64-bit words (1 MB to 32 MB). Excess keys only add false positives.
_WORD_BITS = range(17, 23)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each 64-bit hash sets four bits in a single word."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter, including false positives."""
        words = self.words.take((keys & len(self.words) - 1).view(np.int64))
        candidates = np.flatnonzero(words != 0)
        masks = _bit_masks(keys[candidates])
        return candidates[words[candidates] & masks == masks]


def build_bloom_filter(keys_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of hashes. The input is scanned twice."""
    size_log2 = (4 * keys_df.count()).bit_length()
    num_words = 1 << min(max(size_log2, _WORD_BITS[0]), _WORD_BITS[-1])

    def compute_word_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch[0].to_numpy()
            masks = _bit_masks(hashes.view(np.uint64)).view(np.int64)
            yield pa.record_batch({"word": hashes & num_words - 1, "bits": masks})

    masks_df = keys_df.mapInArrow(compute_word_masks, "word bigint, bits bigint")
    nonzero_words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))


def _bit_masks(keys: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (keys >> shift & 63) for shift in (40, 46, 52, 58)]
    )
