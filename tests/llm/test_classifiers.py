import random

from centrum.llm.quality_mil import learn_quality, score_quality
from centrum.llm.toxicity import TermAutomaton, hits, learn_toxicity, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    r = random.Random(4)
    terms = ["abc", "abcab", "bacca", "ccabbacab", "aab*"]
    automaton = TermAutomaton(terms)
    for _ in range(4000):
        word = "".join(r.choice("abc") for _ in range(r.randint(1, 11)))
        near = [d for t in terms[:4] if (d := distance(word, t)) <= (0 if len(t) < 5 else 1 if len(t) < 9 else 2)]
        assert automaton.edits(word) == (0 if word.startswith("aab") else min(near, default=None)), word


def test_quotation_is_told_from_abuse():
    automaton = TermAutomaton(["stupid"])
    assert hits('You stupid, stupd man. He said "what a stupid idea" and left.', automaton) == (1, 1, 1)


def test_models_learn_from_labels(spark):
    # Made-up texts: toxic ones hold an insult, bad ones are full of signs.
    r = random.Random(8)
    make = lambda: [r.choice("abcdefgh") + r.choice("aeiou") + r.choice("klmnrst") * r.randint(1, 2) for _ in range(r.randint(20, 300))]
    rows = []
    for i in range(600):
        words, toxic, bad = make(), i % 4 == 0, i % 3 == 0
        if toxic:
            words[r.randrange(len(words))] = r.choice(["scoundrel", "nitwit"])
        rows.append((i, " ".join(w + "##" if bad and r.random() < 0.5 else w for w in words), int(toxic), int(not bad)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", None, None)], "doc_id long, text string, toxic int, good int")
    model = learn_toxicity(docs.where("doc_id < 400").selectExpr("text", "toxic AS label"))
    got = score_toxicity(docs, model).collect()
    assert len(got) == 602 and {"scoundrel", "nitwit"} <= set(model.terms)
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in got if 400 <= r.doc_id < 1000) >= 195
    weights = learn_quality(docs.where("doc_id < 400").selectExpr("text", "good AS label"))
    got = score_quality(docs, weights).collect()
    assert sum((r.quality >= 0.5) == bool(r.good) for r in got if 400 <= r.doc_id < 1000) >= 195
    assert all(0 <= r.quality <= 1 for r in got)


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, label int")
    assert score_toxicity(docs, learn_toxicity(none)).first().toxicity < 0.5
    assert score_quality(docs, learn_quality(none)).first().quality == 0.5
