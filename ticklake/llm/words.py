"""Vectorised word hashing for Arrow string columns.

A word is a run of characters other than space and the controls 0x09-0x0D,
with A-Z in lower case. Words become 64-bit hashes straight from the column's
UTF-8 bytes, so that tasks work on arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that one slice holds, whole rows apart.
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODE = np.where(_IS_SPACE, np.uint64(0), mix(_LOWER.astype(np.uint64) + np.uint64(1)))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _ODD, dtype=np.uint64))


_POWERS = _powers(4096)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive row ranges of ``texts`` with about ``size`` bytes each, with their first row."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, side="left"))
        end = min(max(end, at + 1), len(texts))
        yield at, texts.slice(at, end - at)
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and the bounds of each row's words (rows + 1 numbers).

    Null and blank texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    none = np.zeros(0, dtype=np.uint64), np.zeros(n + 1, dtype=np.int64)
    if not n:
        return none
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return none
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    offsets = offsets - first
    space = _IS_SPACE[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    lengths = np.diff(np.append(starts, len(data)))
    codes = _BYTE_CODE[data[starts[0]:]]
    places = np.arange(len(codes)) - np.repeat(starts - starts[0], lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    hashes = mix(np.add.reduceat(codes * powers[places], starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _ODD + words[k:k + n]
    return mix(out)
