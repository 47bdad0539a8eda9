from collections import Counter

import pytest

from centrum.llm.substring_dedup import remove_repeats
from tests.llm.conftest import words


def expected(rows, window):
    seen = Counter()
    for row in rows:
        w = words(row[1])
        seen.update(tuple(w[i: i + window]) for i in range(len(w) - window + 1))
    out = []
    for row in rows:
        w = words(row[1])
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i: i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((row[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [35, 12, 3])
def test_equals_brute_force(spark, document_rows, window):
    docs = spark.createDataFrame(document_rows, "doc_id long, text string, key string").repartition(5)
    got = remove_repeats(docs, window)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(document_rows, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []
