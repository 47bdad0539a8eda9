import re
from collections import Counter

from pyspark.sql import functions as F

from centrum.llm.line_frequency import judge_documents
from tests.llm.conftest import words


def statistics(text):
    w, text = words(text), text or ""
    seen = Counter(tuple(w[i: i + 3]) for i in range(len(w) - 2))
    repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i: i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_brute_force(spark, document_rows):
    rows = document_rows + [(500, "a b\na b\n \n a b\na b\n#5 | <é>\x0b" * 9, "s1"), (501, "x y z x y z x y", "s1"), (502, "x", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    got = judge_documents(docs, F.col("key")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    want = [(r[0], *(s := statistics(r[1])), s[0] < 50 or 100 * s[4] > 50 * s[0]) for r in rows]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_boilerplate_lines_go_and_depleted_documents_with_them(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # digits are alike in lines
    body = lambda i: " ".join(f"w{i}x{j}".translate(letters) for j in range(60))
    menu = "Home | News 12 | " + "about our company and its many products " * 4
    rows = [(i, f"{body(i)}\n{menu.replace('12', str(i))}", "a") for i in range(30)]
    rows += [(100, menu + "\n" + " ".join(f"v{j}".translate(letters) for j in range(30)), "a"), (101, menu + "\n" + body(7), "b"), (102, None, None)]
    rows += [(200 + i, body(99), "b") for i in range(40)]  # copies of one document are no boilerplate
    got = {r.doc_id: (r.removed_lines, r.kept) for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string"), F.col("host")).collect()}
    assert got[3] == ([1], True) and got[100] == ([0], False) and got[101] == ([], True) and got[102] == ([], False) and got[205] == ([], True)


def test_repeated_rows_are_judged_as_if_alone(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # digits are alike in lines
    body = lambda i: " ".join(f"w{i}x{j}".translate(letters) for j in range(60))
    menu = "about our company and its many products " * 5
    rows = [(i, f"{body(i)}\n{menu}", "a") for i in range(30)]
    rows += [rows[3]] * 4
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string"), F.col("host")).collect()
    assert len(got) == 34 and all(r.kept and r.removed_lines == [1] for r in got)


def test_line_on_very_many_documents_goes_whatever_its_share(spark):
    rows = [(i, f"{'about us ' * 9 if i < 30 else ''}\n{chr(97 + i % 26) * (1 + i // 26)}", "a") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string")
    removed = lambda **limits: judge_documents(docs, F.col("host"), **limits).where("size(removed_lines) > 0").count()
    assert removed() == 0 and removed(most_docs=29) == 30
