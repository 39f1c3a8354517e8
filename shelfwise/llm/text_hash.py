"""Word and shingle hashes of whole Arrow batches of text, without Python strings.

Words are runs of bytes other than white space; A-Z count as a-z. Hashes are 64 bits
wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes hashed at once; bounds the memory of the arrays that are eight times as wide.
PIECE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, 1), _powers(_INVERSE, 1)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(_BASE, max(n, PIECE)), _powers(_INVERSE, max(n, PIECE))]
    return _POWERS


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def in_pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``PIECE`` bytes of text, a longer row alone."""
    ends = utf8(batch.column(column))[1][1:]
    i = 0
    while i < len(ends):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + PIECE, "right")))
        yield batch.slice(i, j - i)
        i = j


def all_pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The slices of :func:`in_pieces` of every batch in turn."""
    for batch in batches:
        yield from in_pieces(batch, column)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; a row's end also ends a word."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
        first = starts[i]
        piece = data[first:ends[j - 1]]
        power, inverse = _powers_to(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * power[:len(piece)], out=total[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[b] - total[a]) * inverse[a])
        i = j
    return out


def shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each row's runs begin.

    A row with fewer words has one hash, of all its words; a row without words has none.
    """
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets)
    tokens = hash_spans(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([tokens, np.zeros(width, np.uint64)])
    out = length.astype(np.uint64)
    for k in range(width):
        word = np.where(k < length, padded[at + k], np.uint64(0))
        out = mix(out * _BASE + word)
    return out, begin
