"""The queries of text preparation and the stages of the corpus pipeline, on small tables with odd rows."""

import os
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from centrum.llm import queries
from centrum.session import stored
from tests.llm.conftest import sha256
from tests.llm.test_decontamination import expected as benchmark_hits
from tests.llm.test_line_frequency import statistics
from tests.llm.test_ngram_join import expected as groups
from tests.llm.test_substring_dedup import expected as without_repeats

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def tables(spark, document_rows, tmp_path_factory):
    """A folder of tables; a made-up word marks the toxic texts, and one benchmark item lies in several texts."""
    folder = str(tmp_path_factory.mktemp("tables"))
    insults = [(600 + i, f"{text} grumblefrotz you {i}", "s1") for i, (_, text, _) in enumerate(document_rows[:30])]
    rows = document_rows + insults
    docs = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i is not None and i % 2), int((i or 0) >= 600)) for i, _, _ in rows] + [(None, 1, None), (9999, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(document_rows[45][1].split()[5:25])), (2, None), (3, "never seen words"), (4, "one two")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def sorted_rows(table, *columns):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=repr)


def test_removed_repeats(spark, tables):
    folder, rows, _ = tables
    want = [(i, n, gone, sha256(text)) for i, n, gone, text in without_repeats(rows, 35)]
    assert sorted_rows(queries.removed_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want, key=repr)


def test_near_duplicate_groups(spark, tables):
    folder, rows, _ = tables
    assert sorted_rows(queries.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id") == groups(rows, 5, 0.75)


def test_contaminated_documents(spark, tables):
    folder, rows, items = tables
    want = [(i, n, hit, len(found), sha256(",".join(found)), hit > 0) for i, n, hit, found in benchmark_hits(rows, items, 10)]
    got = sorted_rows(queries.contaminated_documents(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(want, key=repr) and any(r[-1] for r in got)


def test_judged_documents(spark, tables):
    folder, rows, _ = tables
    want = [(r[0], *(s := statistics(r[1])), s[0] < 50 or 100 * s[4] > 50 * s[0]) for r in rows]
    got = queries.judged_documents(spark, folder)
    assert sorted_rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want, key=repr)
    assert got.where("kept AND base_failed").isEmpty()


@pytest.mark.parametrize("query, folds, held, limit", [(queries.document_toxicity, 3, 1, 0.7), (queries.document_quality, 5, 0, 0.3)])
def test_scores_of_all_documents(spark, tables, query, folds, held, limit):
    folder, rows, _ = tables
    got = query(spark, folder).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit)
        assert r.held_out == (zlib.crc32(str(r.doc_id if r.doc_id is not None else "").encode()) % folds == held)


@needs_tokenizer
def test_every_stage_takes_effect(spark, tables):
    folder, rows, items = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        kept[name] = docs
    assert all(kept[name].columns == columns for name, _ in corpus_pipeline.STAGES[:-1])
    clean = [(r.doc_id, r.text) for r in kept["toxicity"].collect()]
    assert {i for i, _, _ in rows if i is None or i < 600} == {i for i, _ in clean}
    single = [(r.doc_id, r.text) for r in kept["near duplicates"].collect()]
    found = [[g for _, n, g in groups([(i, r[1]) for i, r in enumerate(table)], 5, 0.75) if n] for table in (clean, single)]
    assert len(found[1]) == len(set(found[1])) == len(set(found[0]))
    uncontaminated = [(r.doc_id, r.text) for r in kept["benchmark decontamination"].collect()]
    assert sorted(uncontaminated, key=repr) == sorted(((r[0], r[1]) for r in single if not benchmark_hits([r], items, 10)[0][2]), key=repr)
    assert Counter(r.doc_id for r in kept["personal data"].collect()) == Counter(i for i, _ in uncontaminated)
    assert {r.doc_id for r in kept["packing"].collect()} == {i for i, _ in uncontaminated}
