"""Find maximal repeats in short strings using the LCP interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flatmart.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)

_NO_BYTE = -1


def maximal_repeats(
    strings: Ragged,
    suffix_counts: np.ndarray,
    has_duplicates: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, Ragged]:
    """Return the length of each maximal repeat and the byte offsets of all its occurrences.

    A repeat is maximal if its occurrences have neither a common preceding byte nor a common
    following byte; string boundaries never match. Only the first `suffix_counts` positions of each
    string are indexed. A string flagged in `has_duplicates` represents multiple identical strings,
    so it also counts as a repeat of itself.
    """
    string_ids = parent_row_indices(suffix_counts)
    positions = concat_ranges(strings.starts, suffix_counts)
    lengths = strings.offsets[string_ids + 1] - positions
    order, lcp = _sort_suffixes(strings.values, positions, lengths)

    # Follow each suffix of a duplicated string with a copy whose LCP is the full suffix length.
    entries = parent_row_indices(1 + has_duplicates[string_ids[order]])
    is_duplicate = np.diff(entries, prepend=-1) == 0
    order = order[entries]
    lcp = np.where(is_duplicate, lengths[order], lcp[entries])
    lcp[lcp < min_length] = 0

    prev_bytes = strings.values[positions - 1].astype(np.int16)
    prev_bytes = np.where(
        positions == strings.starts[string_ids], _NO_BYTE, prev_bytes
    )[order]
    prev_differs = (lcp > 0) & (
        (prev_bytes == _NO_BYTE) | (prev_bytes != np.roll(prev_bytes, 1))
    )

    # Prune subtrees whose suffixes all have the same preceding byte: they have no maximal repeats.
    subtree_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(np.isin(subtree_ids, subtree_ids[prev_differs]))
    intervals = _find_maximal_intervals(
        lcp[candidates].tolist(), np.cumsum(prev_differs[candidates]).tolist()
    )
    repeat_lengths, starts, ends = np.fromiter(intervals, np.dtype((np.int64, 3))).T
    occurrences = Ragged(
        candidates[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    occurrences = occurrences.where(~is_duplicate[occurrences.values])
    return repeat_lengths, occurrences.holding(positions[order[occurrences.values]])


def _sort_suffixes(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and the longest common prefix (LCP) array."""
    width = int(lengths.max(initial=0)) + 1
    by_length = np.argsort(lengths.astype(np.min_scalar_type(width)), kind="stable")
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[
        positions[by_length]
    ]
    suffixes *= np.arange(width) < lengths[by_length, None]
    # Padding compares equal to NUL bytes; the stable sort keeps the shorter suffix first on ties.
    by_bytes = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[by_bytes]
    order = by_length[by_bytes]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.min(
        [mismatches.argmax(axis=1), lengths[order[1:]], lengths[order[:-1]]], axis=0
    )
    return order, lcp


def _find_maximal_intervals(
    lcp: list[int], change_counts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP intervals bottom-up and yield (length, start, end) for each maximal one.

    `change_counts` is the cumulative number of changes in the preceding byte up to each entry.
    """
    stack = [(0, 0)]
    for index, depth in enumerate([*lcp, 0]):
        start = index - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if change_counts[index - 1] > change_counts[start]:
                yield length, start, index
        if depth > stack[-1][0]:
            stack.append((depth, start))
