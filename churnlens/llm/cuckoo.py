"""A cuckoo filter: a compact set of 64-bit keys that can also forget them.

A key leaves a 16-bit mark in one of two buckets of four places. Membership tests have no
false negatives and about one false positive in 8,000. A key may be removed only if it was added.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

PLACES = 4
_MIX = 0x5BD1E995


class CuckooFilter:
    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks  # a row per bucket; 0 is a free place

    @classmethod
    def of(cls, keys: Iterable[int]) -> CuckooFilter:
        """A filter that holds ``keys``, each once, with room for more."""
        keys = list(keys)
        buckets = 1 << max(2, int(len(keys) / PLACES / 0.8).bit_length())
        while True:
            made = cls(np.zeros((buckets, PLACES), np.uint16))
            if all(made.add(key) for key in keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, PLACES).copy())

    def to_bytes(self) -> bytes:
        return self.marks.tobytes()

    def _place(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48 & 0xFFFF) or 1
        first = key & (len(self.marks) - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * _MIX & (len(self.marks) - 1))

    def add(self, key: int) -> bool:
        """False if the filter is full; it then has lost a mark and must be built anew."""
        mark, *buckets = self._place(key)
        for turn in range(500):
            for bucket in buckets:
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    return True
            bucket, place = buckets[-1], turn % PLACES
            mark, self.marks[bucket, place] = int(self.marks[bucket, place]), mark
            buckets = [self._other(bucket, mark)]
        return False

    def remove(self, key: int) -> None:
        mark, *buckets = self._place(key)
        for bucket in buckets:
            held = np.flatnonzero(self.marks[bucket] == mark)
            if len(held):
                self.marks[bucket, held[0]] = 0
                return

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._place(key)
        return bool((self.marks[[first, second]] == mark).any())
