"""Format-preserving encryption over arbitrary integer ranges (Black and Rogaway, 2002; Bellare et al., 2009)."""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10


class FeistelCipher:
    """A family of keyed permutations, one per ``tweak`` and domain size. Set ``inverse`` to decrypt."""

    def __init__(self, secret: bytes, inverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha3_256(secret).digest()
        self._inverse = inverse

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map a valid ``value`` through a permutation of the valid integers below ``domain_size``.

        The Feistel network operates on the domain rounded up to a perfect square, and cycle walking reapplies it
        until the result is in range and valid.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            self._key + f"{tweak}\0{domain_size:x}\0".encode()
        )
        rounds, sign = (
            (range(_ROUNDS - 1, -1, -1), -1) if self._inverse else (range(_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, modulus))
            for i in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(bytes([i]) + halves[1 - i % 2].to_bytes(num_bytes))
                halves[i % 2] = (
                    halves[i % 2]
                    + sign * int.from_bytes(round_hash.digest(num_bytes + 16))
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size and is_valid(value):
                return value

    def respell(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], bool] = lambda _: True,
    ) -> str:
        """Map a valid ``text`` through a permutation of the valid strings with the same format.

        Each character stays within the first alphabet that contains it. Characters in no alphabet are unchanged.
        """
        char_alphabets = [
            next((alphabet for alphabet in alphabets if char in alphabet), char)
            for char in text
        ]
        value = 0
        for char, alphabet in zip(
            reversed(text), reversed(char_alphabets), strict=True
        ):
            value = value * len(alphabet) + alphabet.index(char)

        def unrank(rank: int) -> str:
            chars = []
            for alphabet in char_alphabets:
                rank, digit = divmod(rank, len(alphabet))
                chars.append(alphabet[digit])
            return "".join(chars)

        return unrank(
            self.permute(
                value,
                math.prod(map(len, char_alphabets)),
                tweak,
                lambda n: is_valid(unrank(n)),
            )
        )
