"""DartMinHash (Christiani, 2020): weighted MinHash whose cost scales with the non-zero weights.

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane, which
is identical across sets. A dart hits a set if it falls below the element's weight in that set. Each
dart hashes to one signature position, which keeps the hit with the minimum rank. Two signatures
therefore match at a position with probability equal to their sets' weighted Jaccard similarity.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil, exp, factorial, log, log2

import numpy as np

from flatmart.llm.support.arrays import GOLDEN_RATIO_64, Ragged, mix64, concat_ranges

# Poisson(1) CDF scaled to 64 bits: a cell has more than k darts if its hash exceeds entry k.
_POISSON_CDF_THRESHOLDS = [
    int(2**64 * sum(exp(-1) / factorial(n) for n in range(k + 1))) for k in range(16)
]


def compute_signatures(
    sets: Ragged, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of `num_hashes` hashes per set of 64-bit element hashes with positive weights.

    All empty sets get the same signature, which matches no other signature at any position.
    """
    total_weights = sets.holding(weights).reduce(np.add)
    min_ranks = np.full((len(sets), num_hashes), np.inf)
    # Usually enough darts to fill every position; incomplete signatures are retried with more.
    num_darts = num_hashes * (log(num_hashes) + 2)
    pending = np.flatnonzero(total_weights > 0)
    while len(pending):
        value_idx = concat_ranges(sets.starts[pending], sets.lengths[pending])
        set_idx = np.repeat(pending, sets.lengths[pending])
        hits = _generate_darts(
            sets.values[value_idx],
            weights[value_idx],
            num_darts / total_weights[set_idx],
        )
        for element_idx, rank in hits:
            position = (mix64(rank.view(np.uint64)) >> 32) * num_hashes >> 32
            np.minimum.at(
                min_ranks.ravel(),
                set_idx[element_idx] * num_hashes + position.view(np.int64),
                rank,
            )
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        num_darts *= 2
    return mix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the element indices and ranks of darts within each element's weight and rank limits.

    The plane is divided into regions that double in width and height. Each region is split into
    unit-area cells, shaped so that a rectangle of any aspect ratio is covered by few cells.
    """
    weight_levels, rank_levels = (
        ceil(log2(1 + limits.max())) for limits in (weights, max_ranks)
    )
    for weight_level, rank_level in product(range(weight_levels), range(rank_levels)):
        low_weight = 2**weight_level - 1
        low_rank = 2**rank_level - 1
        cell_width = 2.0 ** (weight_level - rank_level)
        in_region = np.flatnonzero((weights > low_weight) & (max_ranks > low_rank))
        num_columns = np.minimum(
            2**rank_level, np.ceil((weights[in_region] - low_weight) / cell_width)
        )
        num_rows = np.minimum(
            2**weight_level, np.ceil((max_ranks[in_region] - low_rank) * cell_width)
        )
        cell_counts = (num_columns * num_rows).astype(np.int64)
        cell_elements = np.repeat(in_region, cell_counts)
        row, column = np.divmod(
            concat_ranges(0, cell_counts),
            np.repeat(num_columns.astype(np.int64), cell_counts),
        )
        cell_ids = (row << rank_level | column) << 12 | weight_level << 6 | rank_level
        seeds = mix64(
            elements[cell_elements] + cell_ids.view(np.uint64) * GOLDEN_RATIO_64
        )

        active_cells = np.arange(len(seeds))
        for dart_idx, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
            active_cells = active_cells[seeds[active_cells] > threshold]
            if not len(active_cells):
                break
            dart_hash = mix64(seeds[active_cells] + dart_idx)
            element_idx = cell_elements[active_cells]
            weight = (
                low_weight
                + (column[active_cells] + (dart_hash & 0xFFFFF) / 2**20) * cell_width
            )
            rank = (
                low_rank + (row[active_cells] + (dart_hash >> 20) / 2**44) / cell_width
            )
            is_hit = (weight < weights[element_idx]) & (rank < max_ranks[element_idx])
            yield element_idx[is_hit], rank[is_hit]
