"""Words of Arrow text columns as hashes, found with array operations instead of a loop per word.

The texts of an Arrow column lie back to back in one byte buffer.  All words
of a stretch of that buffer are found and hashed at once; memory is bounded by
the stretch, also when a single text is longer than it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once.  A longer text is cut after white space.
STRETCH = 1 << 20

SPACE, LETTER, UPPER, DIGIT, SIGN = 0, 1, 2, 3, 4


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, np.uint8)
    kinds[:33] = SPACE
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[ord("a"):ord("z") + 1] = LETTER
    kinds[ord("A"):ord("Z") + 1] = UPPER
    kinds[128:] = LETTER
    return kinds


KINDS = _byte_kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    def powers(of: int) -> np.ndarray:
        out = np.full(STRETCH + 1, of, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class Words(NamedTuple):
    """Words of one stretch, in order: their text's row, hash, kind of first byte, and more."""

    row: np.ndarray
    hash: np.ndarray  # of the word in lower case (A-Z only)
    prefix: np.ndarray  # hash of its first ``prefix_bytes`` bytes
    kind: np.ndarray  # LETTER, UPPER (first letter a capital), DIGIT or SIGN
    capitals: np.ndarray  # whether the second byte is a capital too


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), offsets


def stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of at most STRETCH that end where a text ends or, inside a long text, after white space."""
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        high = min(low + STRETCH, end)
        if high < end:
            whole = int(offsets[np.searchsorted(offsets, high, "right") - 1])
            if whole > low:
                high = whole
            else:
                spaces = np.flatnonzero(data[low:high] <= 32)
                high = low + int(spaces[-1]) + 1 if len(spaces) else high
        yield low, high
        low = high


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(texts: pa.Array, prefix_bytes: int = 5) -> Iterator[Words]:
    """All words of a text column: runs of letters, of digits, or of other signs."""
    data, offsets = text_buffer(texts)
    power, inverse = _powers()
    for low, high in stretches(data, offsets):
        raw = data[low:high]
        kind = KINDS[raw]
        run = np.where(kind == UPPER, LETTER, kind).astype(np.uint8)
        first, last = np.searchsorted(offsets, low, "right"), np.searchsorted(offsets, high, "left")
        change = np.zeros(len(raw) + 1, bool)
        change[0] = change[-1] = True
        change[1:-1] = run[1:] != run[:-1]
        change[offsets[first:last] - low] = True
        edges = np.flatnonzero(change)
        start, stop = edges[:-1], edges[1:]
        real = run[start] != SPACE
        start, stop = start[real], stop[real]
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * power[:len(raw)], out=total[1:])
        yield Words(
            np.searchsorted(offsets, start + low, "right") - 1,
            mixed((total[stop] - total[start]) * inverse[start]),
            mixed((total[np.minimum(stop, start + prefix_bytes)] - total[start]) * inverse[start]),
            kind[start],
            (stop > start + 1) & (kind[np.minimum(start + 1, len(raw) - 1)] == UPPER),
        )


def word_hash(word: str, prefix_bytes: int = 5) -> tuple[int, int]:
    """The hash and prefix hash that ``words`` gives a single word."""
    found = next(words(pa.array([word]), prefix_bytes))
    return int(found.hash[0]), int(found.prefix[0])
