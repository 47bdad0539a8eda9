import random

from centrum.llm.phrase_fingerprint import HASHES, fingerprint_likeness, fingerprints, likeness, phrase_ends, text_fingerprint


def phrases(text):
    """Phrases found one character at a time."""
    seen, out, now = set(), [], ""
    for c in text:
        now += c
        if now not in seen:
            seen.add(now)
            out.append(now)
            now = ""
    return out + [now] * bool(now)


def made_up(seed, n):
    r = random.Random(seed)
    stems = ["".join(r.choice("aeioubdgkst") for _ in range(r.randint(2, 7))) for _ in range(300)]
    return " ".join(r.choice(stems) for _ in range(n))


TEXTS = ["a", "aaaaaaaaaaaaaaaaaa", "abababababababab", "\U0001f600é\x00 é" * 9, made_up(1, 800), made_up(2, 30), "x" * 5000 + "y"]


def test_phrases_are_those_found_character_by_character():
    for text in TEXTS:
        ends = phrase_ends(text)
        assert [text[a:b] for a, b in zip([0, *ends], ends)] == phrases(text)


def test_likeness_estimates_the_share_of_common_phrases():
    for i in range(20):
        a, b = made_up(i, 900), made_up(100 + i, 900)
        b = a[: len(a) * i // 20] + b
        x, y = set(phrases(a)), set(phrases(b))
        assert abs(likeness(*fingerprints([a, b])) - len(x & y) / len(x | y)) < 0.16
    x, y = "to be or not to be", "to be or not"
    assert likeness(*fingerprints([x, y])) == len(set(phrases(x)) & set(phrases(y))) / len(set(phrases(x)) | set(phrases(y)))


def test_columns(spark):
    rows = [(t, t) for t in TEXTS] + [(None, ""), ("", None), ("", "a"), (made_up(5, 500), made_up(6, 500))]
    table = spark.createDataFrame(rows, "a string, b string").select(text_fingerprint("a").alias("a"), text_fingerprint("b").alias("b"))
    got = [r.near for r in table.select(fingerprint_likeness("a", "b").alias("near")).collect()]
    assert got[:-2] == [1.0] * (len(TEXTS) + 2) and got[-2] == 0 and 0 < got[-1] < 0.6
    assert all(len(r.a) <= 8 * HASHES for r in table.collect())


def test_a_long_text_takes_no_longer_for_each_character():
    assert len(phrase_ends("ab " * 700_000)) < 10_000
