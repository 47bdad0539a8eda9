import hashlib
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="session")
def document_rows():
    """Made-up texts: copies, near copies, shared passages, odd spacing, nulls and repeated rows."""
    import random

    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 6))) for _ in range(400)]
    make = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, base = make(60), make(150)
    rows = [(i, " ".join(make(r.randint(1, 300))), f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, " ".join(make(40) + passage[i: i + 34 + i % 4] + make(30)), "s0") for i in range(12)]
    for i in range(40):
        near = list(base)
        for _ in range(i % 14):
            near[r.randrange(len(near))] = r.choice(vocabulary)
        rows.append((200 + i, "\t".join(near[i % 5:]).title() if i % 7 == 0 else "  ".join(near[i % 5:]), "s1"))
    rows += [(300 + i, " ".join(base), "s2") for i in range(5)]
    rows += [(400, "la " * 90, "s2"), (401, "", "s2"), (402, None, None), (403, " \t\n", "s1"), (404, "one two", "s1"), (405, "One  two", "s1")]
    rows += [(None, " ".join(base), "s0"), (None, "stray words without an id", None), rows[3], rows[3], (7, "another text under a used id", "s0")]
    return rows
