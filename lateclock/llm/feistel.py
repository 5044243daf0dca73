"""A keyed permutation of 0 .. size - 1 that any task can evaluate without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that fits `size` values.

    Out-of-range results are re-encrypted until they are in range (cycle-walking), which takes fewer
    than four passes on average. Suitable for shuffling, but not cryptographically secure.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.key).encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        result = np.asarray(indices).astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"numbers must lie in 0 .. {self.size - 1}")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(result))
        while len(pending):
            left = result[pending] >> half_bits
            right = result[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64_finalize(right + key) & mask)
            result[pending] = (right << half_bits) | left
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)


def _splitmix64_finalize(x: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> 31)
