"""Word phrases that occur together far more often than their parts suggest.

Counting follows the layout of external-memory language-model estimation.  Only
one stream is counted: the five words from each position on.  Sorted, all phrases
that begin alike stand together, so one walk over the stream adds up the counts
of phrases of every length.  The frequent phrases are then kept in two orders.
In prefix order a phrase comes right after its beginnings, in suffix order right
after its endings, so two more walks find the counts of the parts and which
phrases a longer one absorbs.  No walk holds more than one phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrum.session import stored
from centrum.llm.words import hashed_words, mix, ngrams

#: Words of a task whose phrases are combined before they are sent.
COMBINED_TOGETHER = 3_000_000
#: Bytes of text read at a time; a longer text is read whole.
CHUNK_BYTES = 3 << 20
#: Phrases sent at a time.
SENT_TOGETHER = 20_000
#: Different hashes of word pairs, and the bits of the bitmap of frequent ones: 16 MB, whatever the input.
#: Pairs that share a hash or a bit may pass for frequent; their phrases are dropped when all are counted.
PAIRS, FILTER_BITS = np.uint64(1 << 40), 1 << 27
_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and turns the characters between pieces into line breaks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"): ord("Z") + 1] += 32
_PLAIN[list(_BREAKS)] = ord("\n")


class _Chunk:
    """Words of some texts of one language."""

    def __init__(self, texts: pa.Array, lang: str):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = _PLAIN[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        self.data = data.tobytes()
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(self.data))
        hashes, starts, at = [], [], 0
        for part in hashed_words(plain):
            hashes.append(part.hashes)
            starts.append(part.starts + at)
            at += len(part.data)
        self.hashes, self.starts = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, starts))
        # Words of one piece have the same number.
        breaks = np.flatnonzero(data == ord("\n"))
        self.piece = np.searchsorted(breaks, self.starts) + np.searchsorted(offsets - offsets[0], self.starts, "right")
        self.joined = self.piece[1:] == self.piece[:-1]
        salt = np.uint64(int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little"))
        self.pairs = mix(ngrams(self.hashes, 2) ^ salt) % PAIRS if len(self.hashes) > 1 else np.zeros(0, np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Chunk]]:
    for batch in batches:
        texts, lang = batch.column("text").cast(pa.large_string()), batch.column("lang")
        for name in lang.unique().to_pylist():
            own = texts.filter(pc.equal(lang, name))
            ends = np.cumsum(pc.binary_length(own).to_numpy())
            cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=0, append=-1))
            for start, end in zip([0, *cuts[:-1]], cuts):
                if end > start:
                    yield name, _Chunk(own.slice(start, end - start), name)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n) of hashed neighbouring words."""
    held, size = [], 0

    def combined() -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])

    for _, chunk in _chunks(batches):
        held.append(chunk.pairs[chunk.joined])
        size += len(held[-1])
        if size > COMBINED_TOGETHER:
            yield combined()
            held, size = [], 0
    if size:
        yield combined()


def _key(words: list[bytes]) -> bytes:
    """Language and words as one text in which whatever begins alike sorts together: no word has the separator."""
    return b"\0".join(w.replace(b"\1", b"\1\3").replace(b"\0", b"\1\2") if b"\0" in w or b"\1" in w else w for w in words)


def _unkeyed(key: str) -> list[str]:
    words = key.split("\0")
    return [w.replace("\1\2", "\0").replace("\1\3", "\1") for w in words] if "\1" in key else words


def _windows(batches: Iterator[pa.RecordBatch], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(phrase, n) of the language and phrase from each word on, which ends with its piece or before a rare pair.

    A language without a phrase stands for all its words.
    """
    for lang, chunk in _chunks(batches):
        count = len(chunk.starts)
        if not count:
            continue
        yield pa.RecordBatch.from_arrays([pa.array([_key([lang.encode()])]).cast(pa.string()), pa.array([count])], ["phrase", "n"])
        bit = chunk.pairs % np.uint64(FILTER_BITS)
        goes_on = chunk.joined & (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        size, on = np.ones(count, np.int64), np.ones(count, bool)
        for k in range(longest - 1):
            left = max(0, count - k - 1)
            on[:left] &= goes_on[k:]
            on[left:] = False
            size += on
        # Equal phrases are found by two independent hashes.
        key, proof = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
        for m in range(1, longest + 1):
            at = np.flatnonzero(size == m)
            if len(at):
                key[at], proof[at] = (ngrams(h, m)[at] + np.uint64(m) for h in (chunk.hashes, mix(chunk.hashes + np.uint64(1))))
        order = np.lexsort((proof, key))
        key, proof = key[order], proof[order]
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (proof[1:] != proof[:-1])])
        times, borders = np.diff(np.r_[first, len(order)]), np.r_[chunk.starts, len(chunk.data)]
        for at in range(0, len(first), SENT_TOGETHER):
            one, n = order[first[at: at + SENT_TOGETHER]], times[at: at + SENT_TOGETHER]
            phrases = [_key([lang.encode(), *chunk.data[a:b].split()]) for a, b in zip(borders[one].tolist(), borders[one + size[one]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n)], ["phrase", "n"])


def _sent(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == SENT_TOGETHER:
            yield _sent(held, schema)
            held = []
    if held:
        yield _sent(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _common(x: list, y: list) -> int:
    k = 0
    for a, b in zip(x, y):
        if a != b:
            break
        k += 1
    return k


def _added_up(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    """(lang, words, f) of all phrases that begin the windows of a sorted stream.

    Rarer ones than ``least`` are left out, unless they may go on in the
    neighbouring task: these are the beginnings of the first and last window.
    """
    now, sums, border = [], [], 0  # the words of the open phrases, their counts, how many of them began with the stream
    first = True
    for phrase, n in _rows(batches):
        row = _unkeyed(phrase)
        same = _common(now, row)
        for k in range(len(now), max(same, 1), -1):
            if sums[k - 1] >= least or k <= border:
                yield now[0], now[1:k], sums[k - 1]
        border = len(row) if first else min(border, same)
        first = False
        sums = [s + n for s in sums[:same]] + [n] * (len(row) - same)
        now = row
    for k in range(2, len(now) + 1):
        yield now[0], now[1:k], sums[k - 1]


def _with_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(lang, words, f, parts, task) of a sorted stream of phrases: ``parts`` has the counts of the phrase's proper beginnings.

    Beginnings that stand in an earlier task are null.
    """
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    now, counts = [], []
    for lang, words, f in _rows(batches):
        row = [lang, *words]
        same = _common(now, row)
        counts = (counts[:same] + [None] * len(row))[: len(row)]
        counts[-1], now = f, row
        yield lang, words, f, counts[1:-1], task


_COUNTED = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("f", pa.int64())])
_PARTS = pa.schema([*_COUNTED, ("parts", pa.list_(pa.int64())), ("task", pa.int32())])


def part_counts(phrases: DataFrame) -> DataFrame:
    """``phrases(lang, words, f)`` with ``parts``: the counts of the first word, the first two and so on, without the phrase's own."""
    ordered = phrases.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    walked = stored(ordered.mapInArrow(lambda b: _batched(_with_parts(b), _PARTS), "lang string, words array<string>, f long, parts array<long>, task int"), "part-counts")
    # All beginnings that a task has missed are those of its first phrase: a few for each task.
    missed = walked.where(F.exists("parts", F.isnull)).groupBy("task").agg(F.min(F.struct("lang", "words")).alias("head"))
    missed = missed.select("task", "head.lang", F.explode(F.transform(F.sequence(F.lit(1), F.size("head.words") - 1), lambda k: F.slice("head.words", 1, k))).alias("words"))
    missed = phrases.join(F.broadcast(missed), ["lang", "words"]).groupBy("task").agg(F.array_sort(F.collect_list(F.struct(F.size("words").alias("k"), "f"))).alias("heads"))
    filled = F.transform("parts", lambda f, i: F.coalesce(f, F.get("heads.f", i)))
    return walked.join(F.broadcast(missed), "task", "left").select("lang", "words", "f", filled.alias("parts"))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """((lang, words, f) of phrases found ``least`` times or more, (lang, n) with the number of all words)."""
    # A phrase can't be more frequent than its pairs of neighbouring words, so windows end before rare pairs.
    pairs = texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.pmod("pair", F.lit(FILTER_BITS)) + 1
    bitmap = pairs.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    frequent = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bitmap.toLocalIterator():
        start = (row["bucket"] - 1) * 4096
        frequent[start: start + 4096] = np.frombuffer(row["bits"], np.uint8)
    windows = stored(texts.mapInArrow(lambda b: _windows(b, longest, frequent), "phrase string, n long"), "windows")
    has_words = F.contains("phrase", F.lit("\0"))
    ordered = windows.where(has_words).repartitionByRange("phrase").sortWithinPartitions("phrase")
    counted = ordered.mapInArrow(lambda b: _batched(_added_up(b, least), _COUNTED), "lang string, words array<string>, f long")
    phrases = counted.groupBy("lang", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    totals = windows.where(~has_words).groupBy("phrase").agg(F.sum("n").alias("n"))
    lang = F.replace(F.replace("phrase", F.lit("\1\2"), F.lit("\0")), F.lit("\1\3"), F.lit("\1"))
    return stored(phrases, "phrases"), totals.select(lang.alias("lang"), "n")


def find_collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, absorbed_percent: int = 100, keep: int = 2000, text_col: str = "text", lang: Column | str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``keep`` strongest phrases of each language.

    Texts (A-Z lower-cased) end a piece at each of ``.,;:!?`` and line breaks;
    words are separated by spaces and tabs.  A phrase has 2 to ``longest`` words
    of one piece and occurs ``a`` times, ``least`` or more.  Cut in two, its parts
    occur ``l`` and ``r`` times; the score, floor(1000 * a * n / (l * r)) with
    ``n`` words in the language, is that of the weakest cut (the first, if several
    are).  A phrase is left out if a longer one that contains it is as frequent,
    to ``absorbed_percent``.  Ties go to the more frequent phrase, then by text.

    A null language is ``und``.  Null and empty texts have no phrases; repeated
    rows count like others; an empty table gives an empty table.
    """
    lang = F.col(lang) if isinstance(lang, str) else lang
    texts = docs.select(F.coalesce(lang.cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    phrases, totals = frequent_phrases(texts, longest, least)
    left = stored(part_counts(phrases).withColumnRenamed("parts", "left"), "prefix-order")
    right = part_counts(phrases.withColumn("words", F.reverse("words"))).select("lang", F.reverse("words").alias("words"), F.reverse("parts").alias("right"))
    both = stored(left.join(right.hint("merge"), ["lang", "words"]).where(F.size("words") > 1), "both-orders")

    # A phrase is at least as frequent as any that contains it, so the ones with one word more tell whether it is absorbed.
    size = F.size("words")
    absorbs = lambda part, count: both.where((size > 2) & (F.col("f") * 100 >= count * absorbed_percent)).select("lang", part.alias("words"))
    absorbed = absorbs(F.slice("words", F.lit(1), size - 1), F.get("left", size - 2)).union(absorbs(F.slice("words", F.lit(2), size - 1), F.get("right", F.lit(0))))
    phrases = both.join(absorbed.distinct(), ["lang", "words"], "left_anti").join(totals, "lang")

    exact = lambda count: count.cast("decimal(19,0)")

    def cut(k: Column) -> Column:
        l, r = F.get("left", k - 1), F.get("right", k - 1)
        score = F.call_function("div", exact(F.col("f")) * F.lit(1000).cast("decimal(4,0)") * exact(F.col("n")), exact(l) * exact(r))
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    weakest = F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))
    phrases = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "n", weakest.alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return phrases.withColumn("rank", rank).where(F.col("rank") <= keep).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
