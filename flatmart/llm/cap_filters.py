"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
The directions are all concatenations of one codeword from each of a few small random codebooks, so
the filters that a vector passes can be enumerated without scanning the millions of others.
"""

from dataclasses import dataclass

import numpy as np

from flatmart.llm.support.arrays import Ragged, mix64, lengths_to_offsets

# Lower-dimensional vectors are rotated into this many dimensions, where caps are wider than the
# angle between near neighbours.
_MIN_DIMENSIONS = 64


@dataclass(frozen=True)
class CapFilters:
    """Parameters for `codes` independent product codes, each with `words ** blocks` directions.

    Caps are sized so that a vector passes `passed_per_code` filters per code on average. With the
    defaults, two vectors with cosine similarity 0.9 share a filter with probability above 0.99,
    and unrelated vectors with probability about 1 in 40,000. Increasing `words` or `blocks` lowers
    this false positive rate but requires more codes.
    """

    codes: int = 40
    blocks: int = 3
    words: int = 256
    passed_per_code: float = 3.0
    seed: int = 0

    def decoder(self, dimensions: int) -> "ListDecoder":
        """Build the decoder for this dimensionality, seeded so it is identical in every task."""
        rng = np.random.default_rng([self.seed, dimensions])
        block_width = -(-max(dimensions, _MIN_DIMENSIONS) // self.blocks)
        width = block_width * self.blocks
        rotation = np.linalg.qr(rng.standard_normal((width, dimensions)))[0]
        shape = (self.codes, self.blocks, block_width, self.words)
        codebooks = rng.standard_normal(shape, np.float32)
        codebooks /= np.linalg.norm(codebooks, axis=2, keepdims=True) * np.float32(
            self.blocks**0.5
        )
        permutations = np.array([rng.permutation(width) for _ in range(self.codes)])
        threshold = _cap_threshold(
            self.passed_per_code / self.words**self.blocks, width
        )
        return ListDecoder(
            rotation, permutations.reshape(shape[:3]), codebooks, threshold
        )


@dataclass(frozen=True)
class ListDecoder:
    """A random rotation, plus the coordinates and codewords for each block of each code."""

    rotation: np.ndarray
    coordinates: np.ndarray
    words: np.ndarray
    threshold: float

    def decode(self, vectors: np.ndarray) -> Ragged:
        """Return the 64-bit keys of the filters that each unit vector passes."""
        rotated = vectors @ self.rotation.T
        rows, keys = [], []
        for code, (coordinates, codebooks) in enumerate(
            zip(self.coordinates, self.words)
        ):
            scores = [
                rotated[:, block] @ codebook
                for block, codebook in zip(coordinates, codebooks)
            ]
            matched_rows, directions = find_directions_above_threshold(
                scores, self.threshold
            )
            code_salt = mix64(np.array([vectors.shape[1] << 32 | code], np.uint64))
            rows.append(matched_rows)
            keys.append(directions.view(np.uint64) + code_salt)
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)
        counts = np.bincount(rows, minlength=len(vectors))
        return Ragged(keys[np.argsort(rows, kind="stable")], lengths_to_offsets(counts))


def find_directions_above_threshold(
    scores: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and direction indices of all codeword combinations scoring above `threshold`.

    A combination takes one codeword per block and sums their scores. Candidates are extended block
    by block and pruned once the maximum scores of the remaining blocks cannot bring them above the
    threshold, so every retained candidate yields a result.
    """
    max_scores = [block.max(axis=1) for block in scores]
    slack = sum(max_scores) - threshold
    rows = np.flatnonzero(slack > 0)
    slack = slack[rows]
    directions = np.zeros(len(rows), np.int64)
    for block, block_max in zip(scores, max_scores):
        cutoff = block_max[rows] - slack
        candidate, codeword = np.divmod(
            np.flatnonzero(block[rows] > cutoff[:, None]), block.shape[1]
        )
        rows = rows[candidate]
        directions = directions[candidate] * block.shape[1] + codeword
        slack = block[rows, codeword] - cutoff[candidate]
    return rows, directions


def _cap_threshold(fraction: float, dimensions: int) -> float:
    """Return the inner product with a fixed direction that `fraction` of unit vectors exceed."""
    heights = np.linspace(1, -1, 40_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(np.interp(fraction, area / area[-1], heights))
