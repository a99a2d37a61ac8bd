"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Callable
from hashlib import shake_256
from math import isqrt

_ROUNDS = 10


class Permutation:
    """A keyed pseudorandom permutation of `range(size)`. Each `tweak` gives an independent one."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._half_bytes = self._side.bit_length() // 8 + 1
        self._keyed = shake_256(
            shake_256(key).digest(32) + f"{tweak}\0{size:x}\0".encode()
        )

    def encrypt(self, value: int) -> int:
        """Return the index of `value` in the permuted order."""
        return self._walk(value, self._forwards)

    def decrypt(self, index: int) -> int:
        """Return the value at `index` in the permuted order."""
        return self._walk(index, self._backwards)

    def shift(self, value: int, steps: int) -> int:
        """Advance `value` cyclically by `steps` in permuted order. One step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def _walk(self, value: int, network: Callable[[int, int], tuple[int, int]]) -> int:
        """Cycle-walk: apply `network` over the enclosing square domain until back in range."""
        while True:
            left, right = network(*divmod(value, self._side))
            value = left * self._side + right
            if value < self._size:
                return value

    def _forwards(self, left: int, right: int) -> tuple[int, int]:
        for round_idx in range(_ROUNDS):
            left, right = right, (left + self._scramble(round_idx, right)) % self._side
        return left, right

    def _backwards(self, left: int, right: int) -> tuple[int, int]:
        for round_idx in reversed(range(_ROUNDS)):
            left, right = (right - self._scramble(round_idx, left)) % self._side, left
        return left, right

    def _scramble(self, round_idx: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_idx]) + half.to_bytes(self._half_bytes, "big"))
        return int.from_bytes(hasher.digest(self._half_bytes + 8), "big")
