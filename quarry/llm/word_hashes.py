"""Vectorised 64-bit hashes of the words and word shingles of many texts at once.

The functions take the raw UTF-8 bytes of an Arrow string column, so no Python
object is made per word. A word is a maximal run of bytes other than space and
the five control characters from tab to carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(7)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Splits a string column into runs of rows of about `chunk_bytes` bytes.

    Yields (first row, end row, bytes, offsets). `offsets` has one entry more than
    there are rows and counts from the start of the bytes. A null is an empty text.
    A text longer than `chunk_bytes` is a chunk of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each text's words begin (one entry more than texts)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = _IS_WORD[data]
    joined = np.zeros(n + 1, bool)  # a word goes on from byte i - 1 to byte i
    joined[1:n] = word[1:] & word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(word & ~joined[:-1])
    ends = np.flatnonzero(word & ~joined[1:]) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    hashes += (ends - starts).astype(np.uint64)
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of `size` words inside a text, and where each text's runs begin.

    A text with fewer words has its whole sequence as its only run; a text without
    words has none.
    """
    n, counts = len(words), np.diff(first)
    full = np.zeros(n, np.uint64)
    if n >= size:
        run = words[:n - size + 1].copy()
        for j in range(1, size):
            run *= _STEP
            run += words[j:n - size + 1 + j]
            mix(run)
        full[:len(run)] = run
    valid = np.ones(n, bool)
    for j in range(1, size):  # no run starts at the last words of a text
        valid[first[1:][counts >= j] - j] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at, length = first[short], counts[short]
        run = words[at].copy()
        for j in range(1, size - 1):
            more = length > j
            run[more] = mix(run[more] * _STEP + words[at[more] + j])
        full[at], valid[at] = run, True
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return full[valid], np.concatenate([[0], np.cumsum(runs)])
