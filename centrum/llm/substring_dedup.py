"""Removal of long word sequences that occur more than once in a collection.

The method is compaction of a De Bruijn graph.  Every window of ``window``
consecutive words is an edge between its first and last ``window - 1`` words.
Neighbouring edges of a text that share their smallest inner n-gram (their
anchor) form one path, so a text becomes a few short paths rather than one row
for each edge, and equal edges always lie on paths with equal anchors:

1. An anchor seen once has no repeated edge.  An anchor whose paths are all
   equal is nonbranching: its paths repeat as a whole.
2. At a branching anchor, paths that are equal are merged.  Each distinct path
   goes back to its source coordinates, where its edges are read from the text
   and counted one by one.
3. The repeated spans of a text are joined to it and their words removed.

Hot sequences meet in aggregates and in joins with one row a key, which Spark
splits when they are skewed; no step pairs the copies of a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.session import stored
from centrum.llm.words import hashed_words, mix, ngrams

#: Words in an anchor; windows are cut into runs by their smallest anchor.
ANCHOR_WORDS = 10
#: Window starts handled at a time, at most 2**20.
BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_paths(hashes: np.ndarray, window: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """(anchor, path, start, length) of the paths of one or more texts' consecutive words."""
    found = []
    for low in range(0, max(0, len(hashes) - window + 1), BLOCK):
        block = hashes[low: low + BLOCK + window - 1]
        edges, anchors = ngrams(block, window), ngrams(block, anchor_words)
        places = np.arange(len(anchors), dtype=np.uint64)
        place = (_smallest((mix(anchors) & ~_PLACE) | places, window - anchor_words + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        lengths = np.diff(np.r_[starts, len(place)])
        found.append((anchors[place[starts]], edges, starts, lengths, low))
    return found


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    anchor_words = min(ANCHOR_WORDS, window)
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        for part in hashed_words(batch.column("text")):
            rows = np.flatnonzero(np.diff(part.bounds) >= window)
            out = []
            for row in rows:
                a, b = part.bounds[row], part.bounds[row + 1]
                for anchor, edges, starts, lengths, low in text_paths(part.hashes[a:b], window, anchor_words):
                    path = mix(edges[starts] * np.uint64(3) + mix(edges[starts + lengths - 1]) + lengths.astype(np.uint64))
                    out.append((np.full(len(starts), keys[part.first_row + row]), anchor.view(np.int64), path.view(np.int64), starts + low, lengths))
            if out:
                key, anchor, path, start, length = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(anchor), pa.array(path), pa.array(start.astype(np.int64)), pa.array(length.astype(np.int32))], ["key", "anchor", "path", "start", "length"])


def _edges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The edges on the given paths, read from the texts."""
    for batch in batches:
        keys, spans = batch.column("key").to_numpy(zero_copy_only=False), batch.column("spans")
        for part in hashed_words(batch.column("text")):
            out = []
            for row in range(len(part.bounds) - 1):
                flat = spans[part.first_row + row].values.flatten()
                first, length, count = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in flat)
                starts = np.repeat(first - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
                words = part.hashes[part.bounds[row]: part.bounds[row + 1]]
                for low in range(0, len(words) - window + 1, BLOCK):
                    inside = (starts >= low) & (starts < low + BLOCK)
                    if inside.any():
                        edges = ngrams(words[low: low + BLOCK + window - 1], window)[starts[inside] - low]
                        check = ngrams(words[low: low + BLOCK + window - 1] ^ np.uint64(0x5DEECE66D), window)[starts[inside] - low]
                        out.append((edges.view(np.int64), check.view(np.int64), np.full(len(edges), keys[part.first_row + row]), starts[inside], np.repeat(count, length)[inside]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["edge", "proof", "key", "start", "n"])


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated spans."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        spans = batch.column("spans")
        for row, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            gone = 0
            if spans[row].is_valid:
                first, length = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans[row].values.flatten())
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + length + window - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                gone = len(words) - int(keep.sum())
                n_words.append(len(words))
                words = [w for w, k in zip(words, keep.tolist()) if k]
            else:
                n_words.append(len(words))
            kept.append(b" ".join(words))
            n_removed.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_removed, text) without repeated sequences.

    A word goes if it lies in a window of ``window`` words that also starts
    anywhere else, in the same text too; what is repeated is judged on the
    input, so every copy goes.  Kept words are joined by one space.  Words are
    runs without ASCII white space.  A null text has no words and gives an
    empty text; null ids, repeated ids and repeated rows are rows like others;
    an empty table gives an empty table.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    paths = stored(
        texts.select("key", "text").mapInArrow(lambda b: _paths(b, window), "key long, anchor long, path long, start long, length int"), "paths")

    anchors = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
    # Stored, so that the join has an exchange of its own on both sides and Spark can split a hot anchor.
    anchors = stored(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branching")), "anchors")
    repeated = stored(paths.join(anchors, "anchor"), "repeated-anchors")
    whole = repeated.where("not branching").select("key", "start", "length")

    branching = repeated.where("branching")
    merged = branching.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "length")).alias("at"))
    merged = stored(merged.select("anchor", "path", "n", "at.*"), "branching-paths")
    copied = branching.join(merged.where("n > 1").select("anchor", "path"), ["anchor", "path"]).select("key", "start", "length")
    at = merged.groupBy("key").agg(F.collect_list(F.struct("start", "length", "n")).alias("spans"))
    edges = stored(
        texts.select("key", "text").join(at, "key").mapInArrow(lambda b: _edges(b, window), "edge long, proof long, key long, start long, n long"), "edges")
    common = edges.groupBy("edge", "proof").agg(F.sum("n").alias("total")).where("total > 1").select("edge", "proof")
    single = edges.where("n = 1").join(common, ["edge", "proof"]).select("key", "start", F.lit(1).alias("length"))

    spans = whole.union(copied).union(single).groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return (
        texts.join(spans, "key", "left").select("id", "text", "spans")
        .mapInArrow(lambda b: _without(b, window), f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_col)
    )
