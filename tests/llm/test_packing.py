import os
import random
import zlib

import numpy as np
import pytest

from centrum.llm.packing import pack_documents, packing_patterns, token_ids, training_sequences

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("n", [0, 1, 40, 3000])
def test_patterns_hold_all_pieces_in_few_sequences(n):
    demand = np.bincount(np.random.default_rng(n).integers(0, 32, n), minlength=32)
    plan = packing_patterns(demand)
    assert all((c * np.arange(1, 33)).sum() <= 32 for _, c in plan)
    assert (sum((k * c for k, c in plan), np.zeros(32)) >= demand).all()
    assert sum(k for k, _ in plan) <= 1.03 * (demand * np.arange(1, 33)).sum() / 32 + 8


@needs_tokenizer
def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    r = random.Random(2)
    signs = "ab's 'll  \n\t\r\x0b\x1c\x85\xa0 ​é٣²字🙂<|endoftext|>.,!0129_-ßÁ"
    for text in ["", "<|endoftext|>", " " * 1_000_000, "a" + "\n" * 1_000_000 + "b"] + ["".join(r.choice(signs) for _ in range(r.randint(1, 60))) for _ in range(3000)]:
        assert token_ids(text, FOLDER, 1).tolist() == [*other.encode(text, add_special_tokens=False).ids, 1]


@needs_tokenizer
def test_sequences_round_trip(spark, document_rows):
    docs = spark.createDataFrame([(i, r[1], "x") for i, r in enumerate(document_rows)], "doc_id long, text string, size string")
    pieces = pack_documents(docs, FOLDER, 256)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    sequences = {r.sequence_id: r.ids for r in training_sequences(docs, pieces, FOLDER, 256).collect()}
    end, texts = {}, {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        ids = sequences[r.sequence_id][r.offset: r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        texts.setdefault(r.doc_id, {})[r.start] = ids
    assert max(end.values()) <= 256 and sum(end.values()) > 0.9 * 256 * (len(end) - 1)
    for i, row in enumerate(document_rows):
        assert sum((texts[i][k] for k in sorted(texts[i])), []) == token_ids(row[1], FOLDER, 1).tolist()


@needs_tokenizer
def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []


@needs_tokenizer
def test_short_texts_fill_sequences(spark):
    docs = spark.range(12_800).selectExpr("id AS doc_id", "if(id % 4 = 0, 'a b', null) AS text")
    tokens = 9_600 + 3_200 * len(token_ids("a b", FOLDER, 1))
    assert pack_documents(docs, FOLDER).agg({"sequence_id": "max"}).first()[0] < tokens / 2048 + 3
