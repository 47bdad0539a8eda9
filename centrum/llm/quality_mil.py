"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag has a label.  Every
passage is encoded by its make-up (letters, symbols, repetition, word lengths);
a gated attention learns from document labels which passages decide, and the
attention-weighted mean of the encodings gives the document's score.  Every
passage of a text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from centrum.llm.words import hashed_words

#: Words in a passage.
PASSAGE = 64
HIDDEN = 12
_CLASSES = [
    bytes(range(ord("a"), ord("z") + 1)), bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("0"), ord("9") + 1)), b" ", b"\n\r\t",
    b".,;:", b"!?", b"#*$%&", b"|<>{}[]()=/\\_~^+-", b"'\"", bytes(range(0x80, 0x100)),
]
_TABLES = np.zeros((len(_CLASSES), 256), np.float32)
for _i, _class in enumerate(_CLASSES):
    _TABLES[_i, list(_class)] = 1


def passages(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, index of each passage's row from there, features) piece by piece; a wordless text has one empty passage."""
    for part in hashed_words(column):
        n_words = np.diff(part.bounds)
        n_passages = np.maximum(1, -(-n_words // PASSAGE))
        row = np.repeat(np.arange(len(n_words)), n_passages)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n_passages) - n_passages, n_passages)
        first = part.bounds[:-1][row] + place * PASSAGE
        words = np.minimum(PASSAGE, part.bounds[1:][row] - first)
        x = np.zeros((len(row), len(_CLASSES) + 7), np.float32)
        full = words > 0
        if full.any():
            h, at = part.hashes, part.starts[first[full]]
            size = np.diff(np.r_[at, len(part.data)])[:, None]
            x[full, : len(_CLASSES)] = np.stack([np.add.reduceat(t[part.data], at) for t in _TABLES], 1) / size * 3
            same = [np.r_[np.zeros(min(k, len(h)), np.float32), (h[k:] == h[:-k]).astype(np.float32)] for k in (1, 2, 3)]
            one = np.diff(np.r_[part.starts, len(part.data)]) <= 3
            order = np.lexsort((h, np.repeat(np.arange(full.sum()), words[full])))
            passage_of = np.repeat(np.arange(full.sum()), words[full])[order]
            again = np.r_[False, (h[order][1:] == h[order][:-1]) & (passage_of[1:] == passage_of[:-1])]
            many = np.bincount(passage_of[again], minlength=full.sum())
            x[full, len(_CLASSES):] = np.stack([*(np.add.reduceat(s, first[full]) / words[full] for s in (*same, one.astype(np.float32))), many / words[full], size[:, 0] / words[full] / 10, np.log1p(words[full]) / 4], 1)
        yield part.first_row, row, x


def _sizes(d: int) -> list[tuple[int, ...]]:
    return [(d, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]


def _bags(weights: list[np.ndarray], x: np.ndarray, heads: np.ndarray, of: np.ndarray) -> tuple:
    """Score of each bag, with what the gradient needs."""
    encode, bias, v, u, a, out, constant = weights
    h = np.tanh(x @ encode + bias)
    t, s = np.tanh(h @ v), 1 / (1 + np.exp(-(h @ u)))
    e = (t * s) @ a
    e = np.exp(e - np.maximum.reduceat(e, heads)[of])
    e /= np.add.reduceat(e, heads)[of]
    z = np.add.reduceat(h * e[:, None], heads)
    return 1 / (1 + np.exp(-np.clip(z @ out + constant, -30, 30))), h, t, s, e, z


def fit_attention(x: np.ndarray, of: np.ndarray, y: np.ndarray, steps: int = 500) -> list[np.ndarray]:
    """Fit encoder, gated attention and output by gradient descent (Adam); ``of`` is each passage's bag, in order."""
    r, heads = np.random.default_rng(3), np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    weights = [r.normal(0, 0.4, s) if len(s) > 1 else np.zeros(s) for s in _sizes(x.shape[1])]
    weights[4], weights[5] = r.normal(0, 0.1, HIDDEN), r.normal(0, 0.1, HIDDEN)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, h, t, s, e, z = _bags(weights, x, heads, of)
        g = (p - y) / len(y)
        gz = np.outer(g, weights[5])[of]
        ge = (gz * h).sum(1)
        ge = e * (ge - np.add.reduceat(e * ge, heads)[of])
        gt, gs = np.outer(ge, weights[4]) * s * (1 - t * t), np.outer(ge, weights[4]) * t * s * (1 - s)
        gh = (gz * e[:, None] + gt @ weights[2].T + gs @ weights[3].T) * (1 - h * h)
        gradient = [x.T @ gh, gh.sum(0), h.T @ gt, h.T @ gs, (t * s).T @ ge, z.T @ g, np.array([g.sum()])]
        for w, m, q, d in zip(weights, first, second, gradient):
            d = d + 1e-4 * w
            m += 0.1 * (d - m)
            q += 0.01 * (d * d - q)
            w -= 0.03 * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)
    return weights


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, row, x in passages(batch.column("text")):
            cuts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            bags = [b.astype(np.float32).tobytes() for b in np.split(x, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(bags)), pa.array(bags, pa.binary())], ["label", "bag"])


def learn_quality(examples: DataFrame, most_passages: int = 2_000_000) -> list[np.ndarray]:
    """Learn the model from ``examples(text, label)``, a bounded sample.

    The driver fits on at most ``most_passages`` passages; if the sample has
    more, its longest texts are left out.
    With labels of one kind only, or none, every text gets their mean (or one half).
    """
    d = len(_CLASSES) + 7
    encoded = examples.where("text IS NOT NULL AND label IS NOT NULL").select("text", "label").mapInArrow(_encoded, "label int, bag binary").persist()
    total, longest = 0, 0
    for size, n in sorted(encoded.groupBy(F.length("bag")).count().collect()):
        total += size // (4 * d) * n
        if total > most_passages:
            break
        longest = size
    rows = encoded.where(F.length("bag") <= longest).orderBy("label", "bag").toPandas()
    encoded.unpersist()
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        weights = [np.zeros(s) for s in _sizes(d)]
        weights[-1] += 6 * (2 * y.mean() - 1) if len(y) else 0
        return weights
    bags = [np.frombuffer(b, np.float32).reshape(-1, d) for b in rows["bag"]]
    return fit_attention(np.concatenate(bags).astype(float), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), y)


def score_quality(docs: DataFrame, weights: list[np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with quality (0 to 1) and n_passages; columns of these names are replaced.

    Null, empty and wordless texts are one empty passage.
    """
    docs = docs.drop("quality", "n_passages")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
            for _, row, x in passages(batch.column(text_col)):
                heads = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                scores.append(_bags(weights, x, heads, row)[0])
                counts.append(np.bincount(row))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores)), pa.array(np.concatenate(counts))], [*batch.schema.names, "quality", "n_passages"])

    added = [StructField("quality", DoubleType()), StructField("n_passages", LongType())]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))
