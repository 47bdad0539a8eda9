"""Similarity join of texts on the Jaccard similarity of their word n-gram sets.

The join finds every pair above the threshold without comparing all pairs:

1. Texts with equal n-gram sets collapse into one node.
2. A set needs a share of ``threshold`` of its n-grams in other sets to have a
   partner at all, so n-grams are counted and hopeless sets leave early.
3. Parity sketches: within a band of sizes, n-grams are XORed into the blocks of
   a sketch.  Each n-gram that only one of two sets has changes one block at
   most, so the number of differing blocks is a lower bound of the symmetric
   difference.  The threshold bounds that difference by d; hence among any
   d + 1 filled blocks, taken in the same order for all sets, one at least is
   equal (pigeonhole), and sets are joined on blocks.  Blocks that many sets have
   come last, so a passage that unrelated texts share brings them together only
   if they have little else.
4. Every set meets one pivot of each block.  Longer parity sketches, a sixteenth
   of a set's size, rule out most pairs that only share a passage.  The exact
   sets travel for each set's nearest pivot first, and for its other pivots only
   while they are still apart.
5. Sets that are apart after that meet all others of their blocks, again behind
   the sketches.

So a group of near copies costs one comparison per copy, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.components import connected_components
from centrum.session import stored
from centrum.llm.words import distinct, hashed_words, mix, ngrams

#: N-grams counted by one task at a time.
COUNTED_TOGETHER = 1_000_000
#: 64-bit words of the short sketch that narrows pairs down inside a join.
SKETCH = 8
#: Bits of the bitmap that keeps rows without a match out of a shuffle: 16 MB, whatever the input.
FILTER_BITS = 1 << 27
#: Blocks are told apart by which of these numbers of sets have them; a bitmap of fixed size (8 MB) is kept for each.
COMMON, COMMON_BITS = (4, 32, 256), 1 << 26
_MANY = 0


def ngram_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted n-gram hashes); a text with fewer than n words is one n-gram."""
    for part in hashed_words(column, lower=True):
        for row in range(len(part.bounds) - 1):
            words = part.hashes[part.bounds[row]: part.bounds[row + 1]]
            yield part.first_row + row, distinct(ngrams(words, min(n, len(words)))) if len(words) else words


def _node(grams: np.ndarray) -> int:
    """A number for a set of n-grams, never 0."""
    sums = np.array([grams.sum(), mix(grams).sum(), len(grams)], np.uint64)
    return int(mix(sums[:1] * np.uint64(3) + mix(sums[1:2]) + sums[2:])[0].view(np.int64)) or 1


def _nodes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(g), _node(g)) for _, g in ngram_sets(batch.column("text"), n)]
        size, node = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), pa.array(size, pa.int64()), pa.array(node, pa.int64())], ["id", "key", "n_ngrams", "node"])


_COUNTED = "part int, grams binary, owners binary, runs binary, known binary, times binary"


def _to_count(batches: Iterator[pa.RecordBatch], n: int, parts: int) -> Iterator[pa.RecordBatch]:
    """N-grams with the sets that own them, packed by part of the hash range.

    An n-gram that a task meets in several sets is settled there: its owners are
    ``known`` and one entry without an owner goes on.
    """
    seen: set[int] = set()

    def packed(sets: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        grams = np.concatenate([g for _, g in sets])
        owner = np.repeat(np.arange(len(sets)), [len(g) for _, g in sets])
        nodes = np.array([x for x, _ in sets], np.int64)
        order = np.argsort(grams)
        grams, owner = grams[order], owner[order]
        same = grams[1:] == grams[:-1]
        shared, first = np.r_[False, same] | np.r_[same, False], np.r_[True, ~same]
        times = np.bincount(owner[shared], minlength=len(sets))
        keep = ~shared | first
        nodes = np.r_[nodes, _MANY]
        owner = np.where(shared, len(sets), owner)[keep]
        grams = grams[keep]
        part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((owner, part)) if parts > 1 else np.argsort(owner, kind="stable")
        part, owner, low = part[order], owner[order], grams[order].astype(np.uint32)
        cuts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
        runs = np.diff(np.r_[cuts, len(part)]).astype(np.int32)
        heads = np.flatnonzero(np.r_[True, part[cuts][1:] != part[cuts][:-1]])
        rows = []
        for a, b in zip(heads, np.r_[heads[1:], len(cuts)]):
            end = cuts[b] if b < len(cuts) else len(part)
            rows.append((int(part[cuts[a]]), low[cuts[a]: end].tobytes(), nodes[owner[cuts[a:b]]].tobytes(), runs[a:b].tobytes(), b"", b""))
        known = np.flatnonzero(times)
        rows[0] = (*rows[0][:4], nodes[known].tobytes(), times[known].astype(np.int64).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])], ["part", "grams", "owners", "runs", "known", "times"])

    held, size = [], 0
    for batch in batches:
        for _, grams in ngram_sets(batch.column("text"), n):
            if len(grams) and (node := _node(grams)) not in seen:
                seen.add(node)
                held.append((node, grams))
                size += len(grams)
                if size > COUNTED_TOGETHER:
                    yield packed(held)
                    held, size = [], 0
    if held:
        yield packed(held)


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """How many of the n-grams of this part each set shares with another, packed by part of the sets."""
    join = lambda name, kind: _joined(table, name, kind)
    grams, owner = join("grams", np.uint32), np.repeat(join("owners", np.int64), join("runs", np.int32))
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    heads = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    other = np.r_[False, (owner[1:] != owner[:-1]) & (grams[1:] == grams[:-1])]
    shared = np.repeat(np.logical_or.reduceat(other, heads), np.diff(np.r_[heads, len(grams)]))
    nodes, times = np.unique(owner[shared & (owner != _MANY)], return_counts=True)
    nodes, times = np.r_[nodes, join("known", np.int64)], np.r_[times, join("times", np.int64)]
    part = (mix(nodes.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, heads = np.unique(part[order], return_index=True)
    cut = lambda x: [piece.tobytes() for piece in np.split(x[order], heads[1:])] if len(x) else []
    return pa.table({"part": pa.array(found, pa.int32()), "nodes": pa.array(cut(nodes), pa.binary()), "times": pa.array(cut(times), pa.binary())})


def _summed(table: pa.Table) -> pa.Table:
    """(node, shared) of the sets of a part."""
    nodes, at = np.unique(_joined(table, "nodes", np.int64), return_inverse=True)
    return pa.table({"node": nodes, "shared": np.bincount(at, _joined(table, "times", np.int64), len(nodes)).astype(np.int64)})


def sketch(grams: np.ndarray) -> np.ndarray:
    """Parity bits, four to eight for each n-gram; each n-gram flips one bit."""
    bits = 1 << max(9, (4 * len(grams) - 1).bit_length())
    at = (mix(grams) >> np.uint64(20)).astype(np.int64) % bits
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size))


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Exact sets with their sketch and its short form in SKETCH numbers."""
    names = ["node", "n", "spare", "grams", "sketch", *(f"s{i}" for i in range(SKETCH))]
    for batch in batches:
        rows = []
        for row, grams in ngram_sets(batch.column("text"), n):
            bits = sketch(grams)
            rows.append((batch.column("node")[row].as_py(), len(grams), batch.column("spare")[row].as_py(), grams.tobytes(), bits.tobytes(), *folded(bits, 8 * SKETCH).view(np.int64).tolist()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if name in ("grams", "sketch") else pa.int64()) for x, name in zip(zip(*rows), names)], names)


def signatures(grams: np.ndarray, threshold: float, common: np.ndarray | None = None) -> np.ndarray:
    """Values of which two sets share one at least if their similarity reaches the threshold.

    With ``common``, bitmaps of the values that many sets have, these are left for last; without it, all values are returned.
    """
    size, grow, out = len(grams), 1 / threshold, []
    band = math.floor(math.log(size) / math.log(grow) + 1e-9)

    def chosen(values: np.ndarray, differ: int) -> np.ndarray:
        if common is None or len(values) <= differ:
            return values
        bit = values % np.uint64(COMMON_BITS)
        level = (common[:, bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).sum(0)
        return values[np.lexsort((values, level))[: differ + 1]]

    for scope in (band, band + 1):  # it holds the sets of its own band and of the one below
        partner = min(size / threshold, grow ** (scope + 1))
        differ = math.floor((size + partner) * (1 - threshold) / (1 + threshold) + 1e-6)
        blocks = max(1, round(grow**scope / 2))
        salted = mix(grams ^ np.uint64(scope + 1))
        block = (salted >> np.uint64(32)) % np.uint64(blocks)
        order = np.argsort(block)
        block = block[order]
        heads = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        parity = np.bitwise_xor.reduceat(mix(salted[order]), heads)
        filled = parity != 0
        parity, block = parity[filled], block[heads][filled]
        if len(parity) <= differ:  # too few blocks for the pigeonhole: such sets also meet on single n-grams
            out.append(chosen(mix(salted + np.uint64(scope)), differ))
        out.append(chosen(mix(parity + mix(block * np.uint64(1024) + np.uint64(scope))), differ))
    return distinct(np.concatenate(out))


def _all_signatures(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """(signature, times), added up within a batch."""
    for batch in batches:
        if len(batch):
            found = np.concatenate([signatures(np.frombuffer(g.as_buffer(), np.uint64), threshold) for g in batch.column("grams")])
            value, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], ["signature", "times"])


def _common_signatures(sets: DataFrame, threshold: float) -> np.ndarray:
    """A bitmap for each number in COMMON of the signatures that so many sets have."""
    counts = sets.select("grams").mapInArrow(lambda b: _all_signatures(b, threshold), "signature long, times long")
    counts = counts.groupBy("signature").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON[0])
    bit = F.pmod("signature", F.lit(COMMON_BITS)) + 1
    level = F.explode(F.filter(F.sequence(F.lit(0), F.lit(len(COMMON) - 1)), lambda i: F.get(F.lit(list(COMMON)), i) <= F.col("times")))
    bits = counts.select(level.alias("level"), bit.alias("bit")).groupBy("level", F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    common = np.zeros((len(COMMON), COMMON_BITS // 8), np.uint8)
    for row in bits.toLocalIterator():
        start = (row["bucket"] - 1) * 4096
        common[row["level"], start: start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return common


def _signatures(batches: Iterator[pa.RecordBatch], threshold: float, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [signatures(np.frombuffer(g.as_buffer(), np.uint64), threshold, common) for g in batch.column("grams")]
        if found:
            times = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), *(pa.array(np.repeat(batch.column(c).to_numpy(), times)) for c in ("node", "n", "spare"))], ["signature", "node", "n", "spare"])


def matching(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose number in ``column`` is in ``keys(key)``, and a few others.

    For the large side of a join: a bitmap of fixed size is looked up before the shuffle.
    """
    bit = lambda name: F.pmod(F.col(name), F.lit(FILTER_BITS))
    bitmap = keys.groupBy(F.bitmap_bucket_number(bit("key")).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit("key"))).alias("_bits"))
    at = F.bitmap_bit_position(bit(column))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = table.withColumn("_bucket", F.bitmap_bucket_number(bit(column))).join(F.broadcast(bitmap), "_bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(table.columns)


def _close(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, differ) of the pairs whose sketches allow the threshold; ``differ`` is the number of differing bits."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                differ.append(int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum()))
            differ = np.array(differ, np.int64)
            keep = differ <= batch.column("sizes").to_numpy() * ((1 - threshold) / (1 + threshold)) + 1e-6
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(differ)], ["a", "b", "differ"]).filter(pa.array(keep))

    x, y = (sets.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(v)) for k, v in (("b", "y"), ("a", "x")))
    met = pairs.join(x, "b").join(y, "a").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "x", "y")
    return met.mapInArrow(check, "a long, b long, differ long")


def _still_apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs (a, b) that ``links`` don't connect, directly or through others."""
    label = stored(connected_components(links), "labels")
    for end in ("a", "b"):
        pairs = pairs.join(label.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    x, y = (matching(sets.select(F.col("node").alias(k), F.col("grams").alias(v)), k, pairs.select(F.col(k).alias("key"))) for k, v in (("b", "y"), ("a", "x")))
    return pairs.join(x, "b").join(y, "a").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _links(sets: DataFrame, threshold: float) -> DataFrame:
    """Enough verified pairs (a, b) of nodes to connect all that are linked, directly or through others."""
    common = _common_signatures(sets, threshold)
    rows = stored(sets.select("node", "n", "spare", "grams").mapInArrow(lambda b: _signatures(b, threshold, common), "signature long, node long, n long, spare long"), "signatures")
    alike = lambda a, b: (F.col(a) >= F.col(b) * threshold) & (F.col(b) >= F.col(a) * threshold)
    pivots = rows.groupBy("signature").agg(F.count("*").alias("times"), F.min(F.struct("spare", "node", "n")).alias("p")).where("times > 1")
    pivots = stored(pivots.select("signature", F.col("p.node").alias("pivot"), F.col("p.n").alias("pivot_n")), "pivots")
    met = rows.join(pivots, "signature")
    pairs = met.where((F.col("node") != F.col("pivot")) & alike("n", "pivot_n")).select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    close = stored(_close(pairs, sets, threshold), "close-pairs")
    nearest = close.groupBy("b").agg(F.min(F.struct("differ", "a")).alias("to")).select(F.col("to.a").alias("a"), "b")
    near = stored(_verified(nearest, sets, threshold), "nearest-links")
    near = stored(near.union(_verified(_still_apart(close, near), sets, threshold)), "links")

    label = stored(connected_components(near), "labels")
    labelled = met.select("signature", "node", "n", "pivot").join(label, "node", "left")
    labelled = labelled.select("signature", "node", "n", "pivot", F.coalesce("component", "node").alias("label"))
    apart = labelled.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(F.when(F.col("node") == F.col("pivot"), F.col("label"))).alias("main")).where("low <> high").select("signature", "main")
    bits = [f"s{i}" for i in range(SKETCH)]
    open_ = stored(labelled.join(apart, "signature").join(sets.select("node", *bits), "node"), "open-blocks")
    x = open_.where("label <> main").select("signature", "main", *(F.col(c).alias(f"x_{c}") for c in ("node", "n", "label", *bits)))
    differ = reduce(lambda a, b: a + b, (F.bit_count(F.col(f"x_{c}").bitwiseXOR(F.col(c))) for c in bits))
    y = open_.drop("main")
    rest = x.join(y, "signature").where(
        (F.col("label") != F.col("x_label")) & ((F.col("label") == F.col("main")) | (F.col("x_node") < F.col("node"))) & (F.col("node") != F.col("pivot"))
        & alike("n", "x_n") & (differ <= (F.col("n") + F.col("x_n")) * ((1 - threshold) / (1 + threshold)) + 1e-6))
    rest = rest.select(F.col("x_node").alias("a"), F.col("node").alias("b")).distinct()
    return near.union(_verified(_close(rest, sets, threshold).select("a", "b"), sets, threshold))


def similar_groups(docs: DataFrame, n: int = 5, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_ngrams, component_id, key, first_key).

    Texts are linked if the Jaccard similarity of their sets of distinct word
    n-grams is ``threshold`` or more (A-Z lower-cased; words are runs without
    ASCII white space; a shorter text is one n-gram).  ``component_id`` is the
    smallest id that can be reached over links, the text's own included.
    ``key`` is a hash of id and text, and ``first_key`` that of the group's first
    row, by id.  Null and wordless texts are linked with nothing.  Null ids take part but name no group; repeated rows are copies
    like others; an empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(lambda b: _nodes(b, n), f"id {kind}, key long, n_ngrams long, node long"), "nodes")
    total = rows.agg(F.sum("n_ngrams")).first()[0] or 0
    parts = max(1, math.ceil(total / COUNTED_TOGETHER))
    counted = texts.select("text").mapInArrow(lambda b: _to_count(b, n, parts), _COUNTED)
    shared = counted.groupBy("part").applyInArrow(lambda t: _shared(t, parts), "part int, nodes binary, times binary")
    shared = shared.groupBy("part").applyInArrow(_summed, "node long, shared long")
    nodes = rows.where("n_ngrams > 0").groupBy("node").agg(F.min("key").alias("key"), F.min("n_ngrams").alias("n"))
    hopeful = nodes.join(shared, "node").where(F.col("shared") >= F.col("n") * threshold)
    hopeful = stored(hopeful.select("node", "key", (F.col("n") - F.col("shared")).alias("spare")), "hopeful")
    sets = matching(texts.select("key", "text"), "key", hopeful.select("key")).join(hopeful, "key").select("node", "spare", "text")
    sets = stored(sets.mapInArrow(lambda b: _sets(b, n), "node long, n long, spare long, grams binary, sketch binary, " + ", ".join(f"s{i} long" for i in range(SKETCH))).dropDuplicates(["node"]), "sets")

    label = stored(connected_components(_links(sets, threshold)), "groups")
    rows = rows.join(label, "node", "left").withColumn("label", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    first = rows.where("n_ngrams > 0").groupBy("label").agg(first.alias("first")).select("label", F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key"))
    alone = F.col("n_ngrams") == 0
    return rows.join(first, "label", "left").select(
        F.col("id").alias(id_col), "n_ngrams", F.when(alone, F.col("id")).otherwise(F.col("first_id")).alias("component_id"), "key",
        F.when(alone, F.col("key")).otherwise(F.col("first_key")).alias("first_key"))
