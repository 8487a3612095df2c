"""Counts of a known set of keys in dense vectors, placed by a minimal perfect hash."""

from __future__ import annotations

import numpy as np

_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * _ODD
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives n distinct keys the places 0 to n - 1.

    On each level, keys that are alone in their slot take it and the others go on to the
    next one. A key's place is the number of taken slots before its own. ``keys`` holds the
    keys by place, so that other ones are recognised.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        left, placed = np.unique(keys), 0
        while len(left):
            slot = slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slot, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, placed + np.cumsum(alone) - 1, -1).astype(np.int32))
            placed += int(alone.sum())
            left = left[~alone[slot]]
        self.keys = np.full(placed, -1, np.int64)
        known = np.unique(keys)
        self.keys[self._places(known)] = known

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, taken in enumerate(self.levels):
            at = taken[slots(keys[left], level, len(taken))]
            places[left] = at
            left = left[at < 0]
        return places

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are known, and the places of those."""
        places = self._places(keys)
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return known, places[known]
