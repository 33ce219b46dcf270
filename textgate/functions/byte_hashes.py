"""Vectorized hashing of short windows of a byte string."""

import numpy as np

# The odd number nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_windows(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width``-byte window at each offset in ``starts``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = np.full(starts.shape, width, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= uint64_view[starts + offset] << np.uint64(
            8 * max(offset + 8 - width, 0)
        )
        for _ in range(2):
            hashes ^= hashes >> np.uint64(32)
            hashes *= _MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def extend_hashes(
    hashes: np.ndarray, data: bytes, starts: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    """Return ``hashes`` extended with the next ``byte_counts`` bytes (0 to 8) at each offset in ``starts``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (hashes + byte_counts.astype(np.uint64)) * _MULTIPLIER ^ uint64_view[
        starts
    ] & _LOW_BYTE_MASKS[byte_counts]
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)
