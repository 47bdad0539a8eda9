"""Fingerprints of texts from the phrases a Lempel-Ziv compressor finds in them.

A text is read as phrases, each the shortest piece that hasn't been a phrase
before.  Texts with much in common share many phrases, wherever they stand, so
the Jaccard similarity of the phrase sets behaves like a compression distance.
The smallest hashes of a set are its fingerprint and estimate that similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from centrum.llm.words import distinct, mix

#: Hashes in a fingerprint; the similarity's standard error is at most 0.5 / sqrt(HASHES).
HASHES = 128
#: Characters whose phrases are hashed at a time; a longer text is hashed whole.
HASHED_TOGETHER = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def phrase_ends(text: str) -> list[int]:
    """Where each phrase of a text ends."""
    seen, ends, phrase = set(), [], ""
    for end, char in enumerate(text, 1):
        phrase += char
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            phrase = ""
    return ends + [len(text)] * bool(phrase)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    both = np.ones((2, n), np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.multiply.accumulate(both, axis=1))


def fingerprints(texts: list[str | None]) -> list[str]:
    """For each text its smallest 32-bit phrase hashes in ascending order, as hexadecimal digits; null and empty texts have none."""
    found, held, size = [], [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size > HASHED_TOGETHER:
            found += _hashed(held)
            held, size = [], 0
    return found + _hashed(held)


def _hashed(texts: list[str]) -> list[str]:
    starts, owner, at = [], [], 0
    for i, text in enumerate(texts):
        if text:
            cuts = np.array([0, *phrase_ends(text)[:-1]])
            starts.append(cuts + at)
            owner.append(np.full(len(cuts), i))
            at += len(text)
    if not starts:
        return [""] * len(texts)
    starts, owner = np.concatenate(starts), np.concatenate(owner)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    up, down = _powers(at)
    hashes = mix(np.add.reduceat(points * up, starts) * down[starts]) >> np.uint64(32)
    rows = distinct(owner.astype(np.uint64) << np.uint64(32) | hashes)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return [rows[a: min(b, a + HASHES)].astype(">u4").tobytes().hex() for a, b in zip(bounds[:-1], bounds[1:])]


def likeness(a: str | None, b: str | None) -> float:
    """Estimated Jaccard similarity of the phrase sets behind two fingerprints; texts without phrases are like each other only."""
    if not a or not b:
        return float(not a and not b)
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (a, b))
    both = np.sort(np.concatenate((x, y)).astype(np.uint32))
    twice = both[1:][both[1:] == both[:-1]]
    size = len(both) - len(twice)
    if HASHES in (len(x), len(y)):  # the sets may go on: the smallest hashes of both are a random draw from their union
        size = min(size, HASHES)
        twice = twice[twice <= both[np.r_[True, both[1:] != both[:-1]]][size - 1]]
    return len(twice) / size


@F.pandas_udf(StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column.  Equal texts have equal fingerprints, nulls and empty texts the empty one."""
    return pd.Series(fingerprints(texts))


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness, from 0 to 1, of the texts behind two fingerprint columns."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)
