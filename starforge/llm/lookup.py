"""A hash table of 64-bit keys, filled and searched a whole array at a time."""

from __future__ import annotations

import numpy as np


class KeyTable:
    """Finds the position of each given key among distinct keys; -1 where it is absent."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        self.bits = max(len(keys) * 2, 16).bit_length()
        self.last = (1 << self.bits) - 1
        self.at = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.at[slots] < 0
            self.at[slots[free]] = left[free]
            self.keys[slots] = np.where(free, keys[self.at[slots]], self.keys[slots])
            on = self.at[slots] != left
            left, slots = left[on], (slots[on] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64, copy=False)
        slots = self._slots(keys)
        out = self.at[slots]
        here = np.flatnonzero((out >= 0) & (self.keys[slots] != keys))
        slots = slots[here]
        while len(here):
            slots = (slots + 1) & self.last
            out[here] = self.at[slots]
            on = (out[here] >= 0) & (self.keys[slots] != keys[here])
            here, slots = here[on], slots[on]
        return out
