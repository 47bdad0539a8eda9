"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; what is left of each is a cutting-stock
problem.  Only a histogram of piece lengths reaches the driver.  Column generation
solves the linear program over packing patterns: a knapsack by dynamic
programming finds the pattern worth most at the current prices until none pays.
The rounded patterns say how many pieces of each length share a sequence, and
pieces find their place by their rank within their length, computed in Spark.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.session import stored

#: Piece lengths are rounded up to a multiple of this many tokens in the patterns.
GRAIN = 16
#: Shorter pieces of one length are joined up to this many tokens first, so that rounding wastes little.
JOINED = 128
#: Patterns are sought until none is worth more than this many sequences; the number of sequences is then
#: at most this many times the linear program's optimum.
NEAR_OPTIMUM = 1.001
#: Pieces of one length that are ranked together.
RANKED_TOGETHER = 500_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoding(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(1)
def _slower_encoding(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str | None, folder: str, end: int) -> np.ndarray:
    """Token ids of a text, closed by ``end``."""
    try:
        ids = _encoding(folder).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # white space too long for its regular expressions
        ids = _slower_encoding(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, end).astype("<u4")


def knapsack(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..len(prices) that fits into ``room``, and its counts."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, int)
    backwards = prices[::-1]
    for r in range(1, room + 1):
        n = min(r, len(prices))
        worth = best[r - n: r] + backwards[len(prices) - n:]
        i = int(worth.argmax())
        best[r], last[r] = (worth[i], n - i) if worth[i] > best[r - 1] else (best[r - 1], 0)
    counts, r = np.zeros(len(prices), int), room
    while r > 0:
        if last[r]:
            counts[last[r] - 1] += 1
            r -= last[r]
        else:
            r -= 1
    return float(best[room]), counts


def packing_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(sequences, pieces of each size) that hold ``demand[i]`` pieces of size i + 1 in sequences of len(demand).

    Together the patterns have room for each demanded piece once or more.
    """
    room, sizes = len(demand), np.flatnonzero(demand)
    if not len(sizes):
        return []
    wanted = demand[sizes].astype(float)
    columns = np.diag(room // (sizes + 1)).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    for _ in range(40 * len(sizes)):
        amounts = np.maximum(inverse @ wanted, 0)
        prices = np.zeros(room)
        prices[sizes] = np.maximum(inverse.sum(0), 0)
        worth, counts = knapsack(prices, room)
        if worth <= NEAR_OPTIMUM:
            break
        column = counts[sizes].astype(float)
        change = inverse @ column
        up = np.flatnonzero(change > 1e-9)
        leave = up[np.argmin(amounts[up] / change[up])]
        columns[:, leave] = column
        pivot = inverse[leave] / change[leave]
        inverse -= np.outer(change, pivot)
        inverse[leave] = pivot
    amounts = np.floor(np.maximum(inverse @ wanted, 0) + 1e-6).astype(int)
    plan = [(int(n), c.astype(int)) for n, c in zip(amounts, columns.T) if n]
    left = np.maximum(demand[sizes] - sum((n * c for n, c in plan), np.zeros(len(sizes), int)), 0)
    while left.any():  # what rounding down has left is less than one sequence for each pattern
        counts, free = np.zeros(len(sizes), int), room
        for i in range(len(sizes) - 1, -1, -1):
            counts[i] = min(left[i], free // (sizes[i] + 1))
            free -= counts[i] * (sizes[i] + 1)
        n = max(1, int(min(left[counts > 0] // counts[counts > 0])))
        plan.append((n, counts))
        left = left - n * counts
    full = []
    for n, c in plan:
        counts = np.zeros(room, int)
        counts[sizes] = c
        full.append((n, counts))
    return full


def _pieces(batches: Iterator[pa.RecordBatch], folder: str, room: int, end: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "key", "start", "length", "ids_crc32", "doc_tokens"]
    for batch in batches:
        row, found = [], []
        for i, text in enumerate(batch.column("text")):
            ids = token_ids(text.as_py(), folder, end)
            for at in range(0, len(ids), room):
                piece = ids[at: at + room]
                row.append(i)
                found.append((at, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
        start = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
        own = batch.select(["id", "key"]).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([*own.columns, *start], names)


def pack_documents(docs: DataFrame, tokenizer_dir: str, room: int = 2048, end: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A text's tokens are followed by ``end``, so null and empty texts have one
    token.  ``start`` is the piece's place in its document, ``offset`` its place
    in its sequence, where pieces follow each other without gaps.  Repeated
    rows and ids are packed like others; an empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(lambda b: _pieces(b, tokenizer_dir, room, end), f"id {kind}, key long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = stored(pieces, "pieces")

    # Pieces of one length form units: one piece, or as many short ones as JOINED tokens hold.
    count = np.zeros(room + 1, int)
    for r in pieces.groupBy("length").count().collect():
        count[r["length"]] = r["count"]
    length = np.arange(room + 1)
    joined = np.maximum(1, min(JOINED, room) // np.maximum(length, 1))
    units, size = -(-count // joined), -(-joined * length // GRAIN)
    demand, first_unit = np.zeros(room // GRAIN, int), np.zeros(room + 1, int)
    for n in np.flatnonzero(count):
        first_unit[n] = demand[size[n] - 1]
        demand[size[n] - 1] += units[n]
    plan = packing_patterns(demand)
    first = np.cumsum([0, *(n for n, _ in plan)])
    # For each size, the ranks from which on units belong to a pattern, its first sequence and its units a sequence.
    places = {}
    for s in np.flatnonzero(demand):
        own = [(n * int(c[s]), int(at), int(c[s])) for (n, c), at in zip(plan, first) if c[s]]
        places[int(s) + 1] = tuple(np.array(x) for x in (np.cumsum([0, *(n for n, _, _ in own[:-1])]), [at for _, at, _ in own], [m for _, _, m in own]))

    groups = max(1, -(-int(count.max()) // RANKED_TOGETHER))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("key", "start"), F.lit(groups)))
    before = pieces.groupBy("length", "part").count().withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "start")) - 1)
    ranked = ranked.join(before.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before", "key")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            unit = first_unit[own] + rank // joined[own]
            sequence = np.zeros(len(own), np.int64)
            for s in np.unique(size[own]):
                at = size[own] == s
                begins, sequences, each = places[int(s)]
                i = np.searchsorted(begins, unit[at], "right") - 1
                sequence[at] = sequences[i] + (unit[at] - begins[i]) // each[i]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "start", "length", "ids_crc32", "doc_tokens", "rank")), pa.array(sequence)], ["id", "start", "length", "ids_crc32", "doc_tokens", "rank", "sequence_id"])

    placed = ranked.mapInArrow(place, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, rank long, sequence_id long")
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.withColumn("offset", offset).drop("rank").withColumnRenamed("id", id_col)


def training_sequences(docs: DataFrame, pieces: DataFrame, tokenizer_dir: str, room: int = 2048, end: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(sequence_id, ids) of the packed pieces of documents with unique ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, pieces in zip(batch.column("text").to_pylist(), batch.column("pieces").to_pylist()):
                ids = token_ids(text, tokenizer_dir, end)
                out += [(p["sequence_id"], p["offset"], ids[p["start"]: p["start"] + p["length"]].tolist()) for p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["sequence_id", "offset", "ids"])

    own = pieces.groupBy(id_col).agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces"))
    cuts = docs.select(id_col, F.col(text_col).alias("text")).join(own, id_col).select("text", "pieces").mapInArrow(cut, "sequence_id long, offset long, ids array<long>")
    whole = cuts.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("cuts"))
    return whole.select("sequence_id", F.flatten("cuts.ids").alias("ids"))
