"""A vectorized hash table for batch lookups of token ids by word."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wagelens.llm.ragged import Ragged

# A key is a word's zero-padded bytes followed by a length byte. Longer words are not cached.
_KEY_BYTES = 32
MAX_WORD_BYTES = _KEY_BYTES - 1

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)
_ALL_TRUE_MASK = 0x01010101


class WordCache:
    """Fixed-capacity hash table that uses open addressing with linear probing.

    Entries are indexed from 1 in insertion order. Entry 0 indicates a cache miss and has no ids.
    """

    def __init__(self, slot_bits: int = 21) -> None:
        self._shift = 64 - slot_bits
        self._capacity = 1 << slot_bits - 1
        self._slots = np.zeros(1 << slot_bits, np.int32)
        self._keys = np.zeros((self._capacity, len(_HASH_MULTIPLIERS)), np.uint64)
        self._offsets = np.zeros(self._capacity + 1, np.int64)
        self._values = np.zeros(8 * self._capacity, np.int32)
        self._size = 1

    @property
    def ids(self) -> Ragged:
        """The token ids of every entry."""
        return Ragged(
            self._values[: self._offsets[self._size]], self._offsets[: self._size + 1]
        )

    def find(self, words: Ragged) -> np.ndarray:
        """Return the entry index of each word, or 0 on a cache miss."""
        keys = _encode_keys(words)
        entries = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        slots = self._first_slots(keys)
        while len(pending):
            candidates = self._slots.take(slots, mode="wrap")
            is_match = (self._keys.take(candidates, axis=0) == keys).view(np.uint32)[
                :, 0
            ] == _ALL_TRUE_MASK
            entries[pending] = candidates
            collisions = np.flatnonzero(~is_match & (candidates != 0))
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = slots[collisions] + 1
        return entries

    def add(self, words: Ragged, ids: Ragged) -> None:
        """Insert token ids for distinct, uncached words, clearing the cache first if it is full."""
        cacheable_indices = np.flatnonzero(words.lengths <= MAX_WORD_BYTES)
        keys = _encode_keys(words)[cacheable_indices]
        ids = ids.take(cacheable_indices)
        if not self._has_room_for(ids):
            self._slots.fill(0)
            self._size = 1
            if not self._has_room_for(ids):
                return
        entries = self._size + np.arange(len(ids))
        write_offset = self._offsets[self._size]
        self._keys[entries] = keys
        self._offsets[entries + 1] = write_offset + ids.offsets[1:]
        self._values[write_offset : write_offset + len(ids.values)] = ids.values
        self._size += len(ids)

        slots = self._first_slots(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _has_room_for(self, ids: Ragged) -> bool:
        num_values = self._offsets[self._size] + len(ids.values)
        return self._size + len(ids) <= self._capacity and num_values <= len(
            self._values
        )

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys @ _HASH_MULTIPLIERS
        return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[0] >> self._shift).view(
            np.int64
        )


def _encode_keys(words: Ragged) -> np.ndarray:
    """Pack each word into four uint64s. Oversized words get a length that matches no entry."""
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    padded = np.concatenate([words.values, np.zeros(_KEY_BYTES, np.uint8)])
    keys = sliding_window_view(padded, _KEY_BYTES).view(f"V{_KEY_BYTES}")[:, 0][
        words.offsets[:-1]
    ]
    keys = keys.view(np.uint8).reshape(-1, _KEY_BYTES)
    keys &= (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).take(
        lengths, axis=0
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64)
