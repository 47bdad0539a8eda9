import numpy as np
import pytest

from centrum.llm.ngram_join import COMMON, COMMON_BITS, folded, matching, signatures, similar_groups, sketch
from tests.llm.conftest import UPPER, words


def shingles(text, n):
    w = words((text or "").translate(UPPER))
    return {tuple(w[i: i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def expected(rows, n, threshold):
    sets = [shingles(row[1], n) for row in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and len(x & y) >= threshold * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    return sorted(((r[0], len(s), least(i)) for i, (r, s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize("n,threshold", [(5, 0.75), (2, 0.6)])
def test_equals_brute_force(spark, document_rows, n, threshold):
    docs = spark.createDataFrame(document_rows, "doc_id long, text string, node string").repartition(4)
    got = similar_groups(docs, n, threshold).drop("key", "first_key")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(document_rows, n, threshold)


def test_sets_above_the_threshold_share_a_signature():
    r = np.random.default_rng(1)
    common = r.integers(0, 256, (len(COMMON), COMMON_BITS // 8), dtype=np.uint8)
    for size in [1, 2, 3, 4, 5, 7, 8, 12, 16, 21, 28, 40, 90, 200, 700] * 20:
        x = r.integers(0, 2**63, size, dtype=np.uint64)
        for gone in {0, size // 7, size // 8}:
            more = int(((size - gone) / 0.75 - size)) if gone < size // 7 else gone
            y = np.r_[x[gone:], r.integers(0, 2**63, max(0, more), dtype=np.uint64)]
            both = size - gone
            if both >= 0.75 * (size + len(y) - both):
                assert np.intersect1d(signatures(np.unique(x), 0.75, common), signatures(np.unique(y), 0.75, common)).size


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_differing_sketch_bits_never_exceed_the_symmetric_difference():
    r = np.random.default_rng(2)
    for size, other in [(1, 3), (100, 100), (130, 700), (900, 1100), (3000, 2500)]:
        both = r.integers(0, 2**63, min(size, other) // 2, dtype=np.uint64)
        x, y = (np.unique(np.r_[both, r.integers(0, 2**63, n - len(both), dtype=np.uint64)]) for n in (size, other))
        short = min(len(sketch(x)), len(sketch(y)))
        differ = np.bitwise_count(folded(sketch(x), short) ^ folded(sketch(y), short)).sum()
        assert differ <= len(np.setxor1d(x, y))


def test_bitmap_keeps_every_match_and_little_else(spark):
    rows = spark.range(20000).selectExpr("xxhash64(id) AS number", "id")
    found = {r.id for r in matching(rows, "number", rows.where("id % 10 = 0").selectExpr("number AS key")).collect()}
    assert set(range(0, 20000, 10)) <= found and len(found) < 2100
    assert matching(rows, "number", rows.where("id < 0").selectExpr("number AS key")).count() == 0


def test_a_shared_passage_brings_no_unrelated_texts_together():
    r = np.random.default_rng(7)
    passage = r.integers(0, 2**63, 120, dtype=np.uint64)
    sets = [np.unique(np.r_[passage, r.integers(0, 2**63, 280, dtype=np.uint64)]) for _ in range(30)]
    values, times = np.unique(np.concatenate([signatures(x, 0.75) for x in sets]), return_counts=True)
    assert (times >= COMMON[0]).any()
    common, bit = np.zeros((len(COMMON), COMMON_BITS // 8), np.uint8), values[times >= COMMON[0]] % np.uint64(COMMON_BITS)
    np.bitwise_or.at(common[0], bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
    times = np.unique(np.concatenate([signatures(x, 0.75, common) for x in sets]), return_counts=True)[1]
    assert (times < COMMON[0]).all()
