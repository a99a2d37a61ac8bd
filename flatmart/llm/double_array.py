"""A double-array trie of byte strings (Aoe, 1989) with vectorized common prefix search."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ALPHABET = 256


class DoubleArrayTrie:
    """Trie where `node` transitions to `child = base[node] + byte` if `check[child] == node`."""

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        """Build the trie from non-empty keys and non-negative values."""
        base, check, value = {}, {}, {}
        occupied, first_free = bytearray(b"\1"), 1
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            if any(occupied[-2 * _ALPHABET :]):
                occupied.extend(bytes(16 * _ALPHABET))
            first_free = occupied.find(0, max(first_free, _ALPHABET))
            base[node] = _first_fit(occupied, list(children), first_free)
            for byte, child_keys in children.items():
                occupied[base[node] + byte] = 1
                check[base[node] + byte] = node
                stack.append((base[node] + byte, depth + 1, child_keys))

        size = len(occupied) + _ALPHABET
        self._base = _as_array(base, size, 0)
        self._check = _as_array(check, size, -1)
        self._value = _as_array(value, size, -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, boundary_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key in `data` that begins at one of `starts`.

        Matches are ordered shortest first and never cross a position set in `boundary_mask`. The
        end of `data` must be marked as a boundary.
        """
        results = [(starts[:0], starts[:0], self._value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self._base[nodes] + data[starts + depth]
            has_child = self._check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            depth = depth + 1
            values = self._value[nodes]
            match_starts = starts[values >= 0]
            results.append((match_starts, match_starts + depth, values[values >= 0]))
            in_bounds = ~boundary_mask[starts + depth]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return tuple(map(np.concatenate, zip(*results)))


def _first_fit(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Find the lowest base that maps every label to a free slot, the first at or after `slot`."""
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]


def _as_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
