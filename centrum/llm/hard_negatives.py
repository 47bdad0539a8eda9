"""Hard negatives for contrastive training: near vectors of another label, found behind bounds on the inner product.

Each vector is stored with the mean and deviation of its segments.  The product
of two segments' means, plus or minus the product of their deviations, bounds
their inner product (Cauchy-Schwarz).  Coarse segments rule out most pairs, finer
ones the next, and only what is left is scored exactly.

Anchors are a stated query set.  They are taken in blocks of bounded size, and
each block meets all vectors where these are: only a task's best rows for each
anchor are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrum.session import stored

#: Anchors that travel to all tasks at a time.
ANCHORS_TOGETHER = 8192
#: Segments of a vector, and how many make one coarse segment.
SEGMENTS, COARSE = 16, 4
#: Pairs bounded or scored at a time.
PAIRS = 1 << 20
_STORED = "id long, label long, vector binary, summary binary"


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per vector, the means of its segments times the root of their length, then their deviations."""
    parts = vectors.reshape(len(vectors), SEGMENTS, -1).astype(float)
    means = parts.mean(2, keepdims=True)
    return np.hstack([means[:, :, 0] * parts.shape[2] ** 0.5, np.sqrt(((parts - means) ** 2).sum(2))])


def coarser(summary: np.ndarray) -> np.ndarray:
    """The summaries of segments COARSE times as long."""
    means, deviations = (x.reshape(len(x), -1, COARSE) for x in np.hsplit(summary, 2))
    joined = means.sum(2) / COARSE**0.5
    return np.hstack([joined, np.sqrt(np.maximum((means**2).sum(2) - joined**2, 0) + (deviations**2).sum(2))])


def bounds(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the inner product of each x with each y, from their summaries."""
    half = x.shape[1] // 2
    middle, spread = x[:, :half] @ y[:, :half].T, x[:, half:] @ y[:, half:].T
    spread += 1 + 1e-9 * np.abs(middle)  # more than the rounding errors of both products
    return middle - spread, middle + spread


class Vectors:
    """Rows of the stored table as arrays."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.vectors, self.fine = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind).reshape(len(self.ids), -1) for c, kind in (("vector", np.int32), ("summary", np.float64)))
        self.coarse = coarser(self.fine)
        self.exact_as_floats = float(np.abs(self.fine).max(initial=0)) ** 2 * self.fine.shape[1] < 2**50


def scores(x: Vectors, rows: np.ndarray, y: Vectors, columns: np.ndarray) -> np.ndarray:
    """Exact inner products."""
    kind = np.float64 if x.exact_as_floats and y.exact_as_floats else np.int64
    return (x.vectors[rows].astype(kind) @ y.vectors[columns].astype(kind).T).astype(np.int64)


class Best:
    """The best pairs of each group: higher scores first, ties by the smaller id."""

    def __init__(self, groups: int, keep: int):
        self.keep, self.least = keep, np.full(groups, np.iinfo(np.int64).min)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        group, score, id_ = (np.r_[a, b] for a, b in ((self.group, group), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[rank < self.keep]
        self.group, self.score, self.id = group[rank < self.keep], score[kept], id_[kept]
        full = rank == self.keep - 1
        self.least[group[full]] = score[order[full]]


def _search(batches: Iterator[pa.RecordBatch], anchors: Vectors, same_label: bool, low: np.ndarray, high: np.ndarray, keep: int) -> Iterator[pa.RecordBatch]:
    """(anchor, id, score) of the ``keep`` best vectors for each anchor and each of its score ranges.

    ``low`` and ``high`` have a row for each anchor and a column for each range.
    """
    ranges = low.shape[1]
    best = Best(low.size, keep)
    step = max(1, PAIRS // len(anchors.ids))
    for batch in batches:
        all_rows = Vectors(batch)
        for start in range(0, len(batch), step):
            rows = np.arange(start, min(len(batch), start + step))
            floor = np.maximum(low, best.least.reshape(low.shape)).min(1)  # below it, a score can't enter any range
            columns, ceiling = np.arange(len(floor)), high.max(1)
            open_ = (anchors.labels[:, None] == all_rows.labels[rows]) == same_label
            open_ &= anchors.ids[:, None] != all_rows.ids[rows]
            for level in ("coarse", "fine"):
                least, most = bounds(getattr(anchors, level)[columns], getattr(all_rows, level)[rows])
                open_ &= (most >= floor[columns, None]) & (least <= ceiling[columns, None])
                x, y = open_.any(1), open_.any(0)
                open_, columns, rows = open_[x][:, y], columns[x], rows[y]
            if not open_.size:
                continue
            score = scores(anchors, columns, all_rows, rows)
            open_ &= (score >= floor[columns, None]) & (score <= ceiling[columns, None])
            x, y = np.nonzero(open_)
            score, anchor, id_ = score[x, y], columns[x], all_rows.ids[rows[y]]
            found = []
            for r in range(ranges):
                fits = (score >= np.maximum(low[anchor, r], best.least[anchor * ranges + r])) & (score <= high[anchor, r])
                found.append((anchor[fits] * ranges + r, score[fits], id_[fits]))
            best.add(*(np.concatenate(c) for c in zip(*found)))
    found = np.unique(np.c_[anchors.ids[best.group // ranges], best.id, best.score], axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["anchor", "id", "score"])


def _searched(table: DataFrame, anchors: DataFrame, search: Callable[[pa.Table], Callable], name: str) -> DataFrame:
    """(anchor, id, score) that ``search`` finds for all anchors, block by block."""
    blocks = max(1, -(-anchors.count() // ANCHORS_TOGETHER))
    found = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(own):
            found.append(stored(table.mapInArrow(search(own), "anchor long, id long, score long"), name))
    return reduce(DataFrame.union, found) if found else table.sparkSession.createDataFrame([], "anchor long, id long, score long")


def _summarised(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        vectors = np.zeros((len(batch), width), np.int64)
        size = np.diff(lists.offsets.to_numpy())
        vectors[np.repeat(np.arange(len(batch)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array([v.tobytes() for v in vectors.astype(np.int32)], pa.binary()), pa.array([s.tobytes() for s in summaries(vectors)], pa.binary())],
            ["id", "label", "vector", "summary"])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, from_percent: int = 50, to_percent: int = 95, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become whole numbers, floor(scale * x), and a score is the inner
    product of two vectors.  An anchor's positives are its ``n_positives`` best
    other vectors of the same label.  For each of them the ``n_negatives`` best
    vectors of another label are returned whose score lies between
    ``from_percent`` and ``to_percent`` of the positive's; nearer ones are often
    wrongly labelled.  Ties go to the smaller id.

    Rows without id, label or vector or with a component that is null or not
    finite take no part, nor do vectors of a length (after scaling) of 2**31 or
    more, whose scores would leave 64 bits.  Shorter vectors are filled up with
    zeros.  Of rows that share an id, the smallest by label and vector counts.
    An empty table gives an empty table.
    """
    whole = F.transform(vector_col, lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * scale)).cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)  # null if a component is null or not a number
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (length < 2.0**62))
    rows = rows.withColumn("vector", F.col("vector").cast("array<long>"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "whole-vectors")
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // SEGMENTS) * SEGMENTS
    table = stored(rows.select("id", "label", "vector").mapInArrow(lambda b: _summarised(b, width), _STORED), "vectors")
    anchors = table.join(rows.where("is_anchor").select("id"), "id", "left_semi")

    def positives(own: pa.Table) -> Callable:
        own = Vectors(own)
        any_score = np.full((len(own.ids), 1), np.iinfo(np.int64).max)
        return lambda batches: _search(batches, own, True, -any_score, any_score, n_positives)

    best_first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _searched(table, anchors, positives, "same-label").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n_positives)
    near = stored(near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")

    def negatives(own: pa.Table) -> Callable:
        near = own.column("near").to_pylist()
        own = Vectors(own)
        low, high = np.full((len(near), n_positives), np.iinfo(np.int64).max), np.zeros((len(near), n_positives), np.int64)  # no score fits
        for i, found in enumerate(near):
            for r, score in enumerate(found):
                low[i, r], high[i, r] = -(-score * from_percent // 100), score * to_percent // 100
        return lambda batches: _search(batches, own, False, low, high, n_negatives)

    aimed = anchors.join(near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("positive_score").alias("near")), "id")
    far = _searched(table, aimed, negatives, "other-label").withColumnRenamed("id", "negative")
    pairs = near.join(far, "anchor").where((F.col("score") * 100 >= F.col("positive_score") * from_percent) & (F.col("score") * 100 <= F.col("positive_score") * to_percent))
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "negative"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
