"""Tokenise whole texts through a cache of the chunks between single blanks.

Byte-level BPE first splits a text into pre-tokens, and a pre-token never reaches
across a blank that follows a non-space character: the blank belongs to what comes
after it.  So the ids of a text are the ids of its blank-separated chunks, one after
the other, and a chunk that was seen before costs a dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from shopflow.llm.bounded_cache import BoundedCache

# What a worker process remembers before its cache starts afresh.
CACHE_BYTES = 200 << 20
# Stands for chunks that cannot be encoded on their own.
_JOIN = False


class ChunkCache:
    """Packs the ids of texts as little-endian unsigned 32-bit integers.

    ``encode_new`` gets a list of strings and returns the packed ids of each.
    """

    def __init__(self, encode_new: Callable[[Sequence[str]], list[bytes]], most_bytes: int = CACHE_BYTES):
        self._encode_new = encode_new
        self._ids = BoundedCache(most_bytes)

    def encode(self, text: str) -> bytes:
        # A chunk's key leaves out the blank before it; the first chunk has none, which
        # its key marks with a blank of its own (no other key can start with one).
        parts = text.split(" ")
        parts[0] = " " + parts[0]
        found = list(map(self._ids.get, parts))
        if None in found:
            new = self._learn({part for part, ids in zip(parts, found) if ids is None})
            found = [new[part] if ids is None else ids for part, ids in zip(parts, found)]
            self._ids.keep(new)
        try:
            return b"".join(found)
        except TypeError:
            return b"".join(self._encode_new(_joined(parts)))

    def _learn(self, keys: Iterable[str]) -> dict[str, bytes | bool]:
        new, plain = {}, []
        for key in keys:
            if key == "" or (key[0] != " " and key[0].isspace()):
                # White space right after the blank may belong to one pre-token with
                # white space before it; texts with such chunks are joined up first.
                new[key] = _JOIN
            else:
                plain.append(key)
        texts = [key[1:] if key[0] == " " else " " + key for key in plain]
        new.update(zip(plain, self._encode_new(texts)))
        return new


def _joined(parts: list[str]) -> list[str]:
    """The chunks of a text, kept together where a run of white space spans a blank."""
    out = [parts[0][1:]]
    for part in parts[1:]:
        inside = part == "" or part[0].isspace()
        if inside and (out[-1] == "" or out[-1][-1].isspace()):
            out[-1] += " " + part
        else:
            out.append(" " + part)
    return out
