"""A keyed permutation over an integer range of any size, for format-preserving pseudonymisation."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Symbol = TypeVar("Symbol")

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A Feistel network with cycle walking, over a domain of any size.

    See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002. ``tweak`` derives distinct
    permutations from the same key, and ``backwards`` selects the inverse.
    """

    key: bytes = field(repr=False)
    tweak: str
    backwards: bool = False

    def of_number(self, value: int, size: int) -> int:
        """Map ``value`` to its pseudonym in ``range(size)``.

        The pseudonym is the next value in the keyed ordering, which avoids fixed points.
        """
        rank = self._walk(value, size, range(_NUM_ROUNDS), 1)
        adjacent_rank = (rank + (-1 if self.backwards else 1)) % size
        return self._walk(adjacent_rank, size, range(_NUM_ROUNDS - 1, -1, -1), -1)

    def of_symbols(
        self, symbols: Sequence[Symbol], alphabets: Sequence[Sequence[Symbol]]
    ) -> list[Symbol]:
        """Permute ``symbols`` as one mixed-radix number, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _walk(self, value: int, size: int, rounds: range, sign: int) -> int:
        modulus = math.isqrt(size - 1) + 1
        derived_key = hmac.digest(self.key, f"{self.tweak}:{size:x}".encode(), "sha256")
        digest_size = modulus.bit_length() // 8 + 9
        while True:
            halves = list(divmod(value, modulus))
            for round_index in rounds:
                target_index = round_index % 2
                other_half = halves[1 - round_index % 2]
                round_output = hashlib.shake_256(
                    derived_key + f"{round_index}:{other_half:x}".encode()
                ).digest(digest_size)
                halves[target_index] = (
                    halves[target_index] + sign * int.from_bytes(round_output)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value
