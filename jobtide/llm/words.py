"""Words of many texts at once, as hashes, worked out with numpy.

A word is a run of letters of the lower-cased text.  All texts of a block lie
in one byte buffer; a running polynomial sum gives the hash of any stretch of
it, so words, prefixes and suffixes cost a few array operations per block and
no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text handled at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[128:] = True


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2^64."""
    up = np.full(n, _FACTOR, np.uint64)
    down = np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Buffer:
    """Bytes with hashes of any stretch."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        n = 1 << max(len(data), 1).bit_length()
        up, self._down = _powers(n)
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * up[: len(data)], out=self._sum[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each stretch start .. end-1; equal bytes give equal hashes anywhere."""
        return mixed((self._sum[end] - self._sum[start]) * self._down[start])


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, lower-cased UTF-8 texts) for stretches of about `limit` bytes; null is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        if held and size + len(data) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def words(texts: list[bytes]) -> tuple[Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """The buffer of the joined texts, the start and end of each word, and each text's first word (one more at the end)."""
    data = b"\n" + b"\n".join(texts) + b"\n"
    buffer = Buffer(data)
    letter = _LETTER[buffer.bytes]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return buffer, start, end, np.searchsorted(start, begins)
