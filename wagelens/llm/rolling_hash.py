"""Rolling hash over a sliding window of bytes."""

import hashlib

import numpy as np

# Each hash depends on this many trailing bytes; older bytes are shifted out of the 32-bit state.
HASH_WINDOW = 32

_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the Gear hash ``h = (h << 1) + gear[byte]`` at every byte by window doubling."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < HASH_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
