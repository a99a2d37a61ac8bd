"""Split texts into overlapping spans so that identical windows get the same key.

A window's anchor is its minimizer (Roberts et al., 2004): the substring of half its length with
the lowest hash. Adjacent windows usually share an anchor and are grouped into one span.
"""

from typing import NamedTuple

import numpy as np

from flatmart.llm.support.arrays import Ragged, mix64, concat_ranges, window_hashes

# Positions are processed in chunks that fit the CPU cache, and packed into the hashes' low bits.
_STEP = 1 << 15
_POSITION_BITS = 20
_NO_ANCHOR = -1


class AnchoredSpans(NamedTuple):
    """The start offset, window count and anchor hash of each span."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


def find_anchored_spans(texts: Ragged, window_size: int) -> AnchoredSpans:
    """Return spans such that each `window_size`-byte window of a text belongs to exactly one."""
    anchor_length = (window_size + 1) // 2
    num_windows = max(0, len(texts.values) - window_size + 1)
    tail_lengths = np.minimum(texts.lengths, window_size - 1)
    crosses_end = np.zeros(len(texts.values), bool)
    crosses_end[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = True

    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    prev_anchor = _NO_ANCHOR
    for offset in range(0, num_windows, _STEP):
        hashes = window_hashes(
            texts.values[offset : offset + _STEP + window_size - 1], anchor_length
        )
        min_indices = _sliding_argmin(hashes, window_size - anchor_length + 1)
        anchors = min_indices + offset
        anchors[crosses_end[offset : offset + len(anchors)]] = _NO_ANCHOR
        change_indices = np.flatnonzero(np.diff(anchors, prepend=prev_anchor) != 0)
        starts.append(change_indices + offset)
        keys.append(hashes[min_indices[change_indices]])
        prev_anchor = anchors[-1]

    starts = np.concatenate(starts)
    keys = np.concatenate(keys)
    valid = ~crosses_end[starts]
    # Minimum hashes have few high bits set, so rehash them to get uniformly distributed keys.
    return AnchoredSpans(
        starts[valid], np.diff(starts, append=num_windows)[valid], mix64(keys[valid])
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes."""
    packed = hashes >> _POSITION_BITS << _POSITION_BITS
    packed |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return (packed & (1 << _POSITION_BITS) - 1).view(np.int64)
