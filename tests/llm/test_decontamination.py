import re

import pytest

from centrum.llm.decontamination import find_contamination
from tests.llm.conftest import UPPER

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(docs, items, n):
    phrases = {(i, tuple(w[k: k + n])) for i, text in items if (w := terms(text)) for k in range(max(1, len(w) - n + 1))}
    out = []
    for row in docs:
        w, hit, found = terms(row[1]), set(), set()
        for item, phrase in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k: k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(str(item))
        out.append((row[0], len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("n", [10, 4])
def test_equals_brute_force(spark, document_rows, n):
    whole = [r[1] for r in document_rows if r[1] and len(r[1].split()) > 40]
    items = [(i, "?".join(t.upper().split()[i: i + 8 + 3 * i])) for i, t in enumerate(whole[:9])]
    items += [(20, "One-two"), (21, "LA la, la!"), (22, None), (23, " ."), (3, "la la la"), (None, "stray words"), (24, "never seen words")]
    docs = spark.createDataFrame(document_rows, "doc_id long, text string, item string").repartition(3)
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), n).select("doc_id", "n_words", "n_hit", "items")
    want = expected(document_rows, [i for i in items if i[0] is not None], n)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_proximity_match(spark):
    docs = spark.createDataFrame([(1, "so aa cc bb dd ee"), (2, "aa bb zz cc")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "aa bb cc dd")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.near_items) for r in find_contamination(docs, items, 4).collect()}
    assert got == {1: (0, ["5"]), 2: (0, [])}


@pytest.mark.parametrize("text,near", [
    ("so aa new bb cc dd", True), ("aa bb cc one two three dd", True), ("x " * 62 + "aa one bb two cc three dd", True), ("bb aa dd cc", True), ("dd cc bb aa", False),
    ("aa one two three four five six seven bb cc dd", False), ("aa bb cc", False),
])
def test_words_between_rare_terms(spark, text, near):
    docs = spark.createDataFrame([(1, text), (2, "bb cc bb cc bb cc")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "aa bb cc dd")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.near_items) for r in find_contamination(docs, items, 4).collect()}
    assert got == {1: (0, ["5"] if near else []), 2: (0, [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in find_contamination(some, items).collect()] == [0]
