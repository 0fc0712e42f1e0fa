"""A dictionary that stays within a number of bytes, for results that workers meet again."""

from __future__ import annotations

from collections.abc import Mapping
from sys import getsizeof

# What one entry takes in the hash table itself.
ENTRY_BYTES = 100
# Longer keys seldom repeat and are not kept.
LONGEST_KEY = 128


class BoundedCache(dict):
    """Maps strings to results; starts afresh when both would exceed ``most_bytes``."""

    def __init__(self, most_bytes: int):
        super().__init__()
        self._most, self._used = most_bytes, 0

    def keep(self, found: Mapping) -> None:
        if max(map(len, found), default=0) > LONGEST_KEY:
            found = {key: value for key, value in found.items() if len(key) <= LONGEST_KEY}
        size = sum(map(getsizeof, found)) + sum(map(getsizeof, found.values())) + ENTRY_BYTES * len(found)
        self._used += size
        if self._used > self._most:
            self.clear()
            self._used = size
        if size <= self._most:
            self.update(found)
