"""One cache at a time in each Python worker process.

Spark reuses worker processes, so one process may serve many stages in turn.  Caches
that outlive their stage would add up; here the next one takes the place of the last.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_held: dict[Hashable, object] = {}


def worker_cache(make: Callable[..., T], *args: Hashable) -> T:
    """What ``make(*args)`` gave earlier in this process, made anew if another cache came between."""
    key = (make, *args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]
