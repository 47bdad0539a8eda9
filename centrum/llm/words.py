"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A column's UTF-8 bytes are read in place: word borders come from a byte class
table, a word's hash is a polynomial over its bytes with random coefficients,
and an n-gram's hash is a polynomial over mixed word hashes.  Nothing loops
over single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is one piece of its own.
PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_SPACE] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"): ord("Z") + 1] = _BYTE_VALUES[ord("a"): ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Word hashes of some consecutive rows; row i has hashes[bounds[i]:bounds[i + 1]]."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray  # the rows' bytes
    starts: np.ndarray  # where each word begins in them


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by sorting: for large arrays of numbers many times faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]]] if len(x) else x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.ones(n, np.uint64)
        done = 1
        while done < n:
            step = min(done, n - done)
            p[done: done + step] = p[:step] * np.uint64(pow(base, done, 2**64))
            done += step
        out.append(p)
    return out[0], out[1]


_POWERS = _powers(1 << 12)


def _hash_spans(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``; bytes between words count as zero."""
    global _POWERS
    if len(data) > len(_POWERS[0]):
        _POWERS = _powers(1 << int(len(data)).bit_length())
    weighted = values[data]
    weighted *= _POWERS[0][: len(data)]
    return mix(np.add.reduceat(weighted, starts) * _POWERS[1][starts])


def hashed_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Words]:
    """Hashes of the words (runs without ASCII white space) of a text column, piece by piece.

    ``lower`` folds A-Z only.  A null has no words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        piece = data[offsets[row]: offsets[end]]
        edges = offsets[row: end + 1] - offsets[row]
        if len(piece):
            solid = ~_SPACE[piece]
            begins = solid.copy()
            begins[1:] &= ~solid[:-1]
            inner = edges[:-1][edges[:-1] < len(piece)]
            begins[inner] = solid[inner]
            starts = np.flatnonzero(begins)
        else:
            starts = np.zeros(0, np.int64)
        hashes = _hash_spans(piece, starts, values) if len(starts) else np.zeros(0, np.uint64)
        yield Words(row, np.searchsorted(starts, edges), hashes, piece, starts)
        row = end


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; positions with fewer words left are cut off."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, done, run, size = None, 0, hashes, 1
    while True:
        if n & size:
            if out is None:
                out = run
            else:
                keep = len(hashes) - done - size + 1
                out = out[:keep] * np.uint64(pow(int(_NGRAM_BASE), size, 2**64)) + run[done: done + keep]
            done += size
        if done == n:
            return mix(out[: len(hashes) - n + 1])
        keep = len(hashes) - 2 * size + 1
        run = run[:keep] * np.uint64(pow(int(_NGRAM_BASE), size, 2**64)) + run[size: size + keep]
        size *= 2
