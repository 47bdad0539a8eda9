import re
from collections import Counter

import pytest

from centrum.llm import collocations
from centrum.llm.collocations import find_collocations
from tests.llm.conftest import UPPER


def expected(rows, least, longest, percent, keep):
    found, total = Counter(), Counter()
    for text, lang in ((t, "und" if g is None else g) for t, g in rows):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for m in range(1, min(longest, len(words) - i) + 1):
                    found[lang, tuple(words[i: i + m])] += 1
    frequent = {(lang, p): a for (lang, p), a in found.items() if len(p) > 1 and a >= least}
    out = []
    for (lang, p), a in frequent.items():
        inside = lambda q: any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(of == lang and len(q) > len(p) and 100 * f >= percent * a and inside(q) for (of, q), f in frequent.items()):
            continue
        cuts = [(1000 * a * total[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= keep:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def texts(document_rows):
    """Made-up texts with breaks, odd white space, control characters and phrases that contain each other."""
    rows = [(text, ["en", "de", None][i % 3]) for i, (_, text, _) in enumerate(document_rows)]
    rows += [("New York City, new york city! in NEW YORK.in the new\tyork  city\x01 \x1cof of of of of of", "en")] * 9
    rows += [("the cat\x0bthe cat sat on;the mat\n\nthe cat sat on the mat", "")] * 5 + [("a\0b c\1 a\0 b\1\2 d " * 30, "x\0\1"), ("a\0b c", "x"), ("", "en"), (None, "fr"), (" .,! \n", "fr"), ("a b " * 3000, "de")]
    return rows


@pytest.mark.parametrize("least,longest,percent,keep", [(5, 5, 100, 2000), (3, 3, 60, 7)])
def test_equals_brute_force(spark, texts, least, longest, percent, keep, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 1500)
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    got = find_collocations(docs, least, longest, percent, keep)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(texts, least, longest, percent, keep))


def test_phrases_that_span_many_tasks(spark, texts):
    """With more tasks than phrases nearly every count and part comes from several of them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = find_collocations(spark.createDataFrame(texts, "text string, lang string"), 20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in got) == sorted(expected(texts, 20, 5, 100, 2000))


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string, words long, f long, n long")).collect() == []
