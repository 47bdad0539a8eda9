"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Labelled texts give the lexicon: whole words and word stems that occur in toxic
texts far more often than chance allows.  The lexicon is a trie.  Intersected
with Levenshtein automata it becomes one automaton, built state by state as
words need it, that reads a word once and finds any term within its number of
misspellings.  A window around each hit tells quotation from abuse, and a
small logistic regression weighs the kinds of hits.
"""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from centrum.llm.examples import fit_logistic

log = logging.getLogger("centrum")

#: Shortest stem; whole words may be as short.
STEM = 4
LONGEST_STEM = 9
#: Characters on either side of a hit that are searched for quotation marks.
CONTEXT = 80
_WORD = re.compile(r"[^\W\d_]+")
_OPEN, _CLOSE = re.compile("[\"“„«]"), re.compile("[\"”“»]")
_KNOWN_WORDS = 200_000


def misspellings(term: str) -> int:
    """Edits that a whole word of this length may have."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class TermAutomaton:
    """All words within the allowed edits of a lexicon; a term that ends in ``*`` is a stem and is taken as it is."""

    terms: list[str]
    _trie: list[dict] = field(default_factory=list)
    _states: dict = field(default_factory=dict)
    _seen: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._trie = [{"next": {}, "edits": 0, "word": None, "stem": False}]
        for term in self.terms:
            at, stem = 0, term.endswith("*")
            edits = 0 if stem else misspellings(term)
            for c in term.rstrip("*"):
                self._trie[at]["edits"] = max(self._trie[at]["edits"], edits)
                if c not in self._trie[at]["next"]:
                    self._trie[at]["next"][c] = len(self._trie)
                    self._trie.append({"next": {}, "edits": 0, "word": None, "stem": False})
                at = self._trie[at]["next"][c]
            self._trie[at]["edits"] = max(self._trie[at]["edits"], edits)
            if stem:
                self._trie[at]["stem"] = True
            else:
                self._trie[at]["word"] = edits
        self._start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> list:
        """[moves, edits of a stem read so far, edits of a word that ends here]; places: trie node -> edits."""
        todo = list(places.items())
        while todo:  # letters of a term may be missing in the word
            node, e = todo.pop()
            if e < self._trie[node]["edits"]:
                for child in self._trie[node]["next"].values():
                    if places.get(child, 9) > e + 1 and self._trie[child]["edits"] > e:
                        places[child] = e + 1
                        todo.append((child, e + 1))
        key = frozenset(places.items())
        if key not in self._states:
            stem = any(e == 0 and self._trie[n]["stem"] for n, e in places.items())
            ends = [e for n, e in places.items() if self._trie[n]["word"] is not None and e <= self._trie[n]["word"]]
            self._states[key] = [{}, stem, min(ends, default=None), places]
        return self._states[key]

    def _move(self, state: list, c: str) -> list:
        places: dict[int, int] = {}
        for node, e in state[3].items():
            here = self._trie[node]
            for letter, child in here["next"].items():
                cost = e + (letter != c)
                if cost <= self._trie[child]["edits"] and cost < places.get(child, 9):
                    places[child] = cost
            if e < here["edits"] and e + 1 < places.get(node, 9):
                places[node] = e + 1
        state[0][c] = self._state(places)
        return state[0][c]

    def edits(self, word: str) -> int | None:
        """0 for a term or a word on a listed stem, 1 or 2 for a misspelled term, else None."""
        if word in self._seen:
            return self._seen[word]
        state = self._start
        found = None
        for c in word:
            state = state[0].get(c) or self._move(state, c)
            if state[1]:
                found = 0
                break
            if not state[3]:
                break
        else:
            found = state[2]
        if len(self._seen) >= _KNOWN_WORDS:
            self._seen.clear()
            self._states.clear()
            self._start = self._state({0: 0})
        self._seen[word] = found
        return found


def hits(text: str, automaton: TermAutomaton) -> tuple[int, int, int]:
    """Listed terms, misspelled terms, and terms of either kind within quotation marks."""
    low = text.lower()
    found = {w: e for w in set(_WORD.findall(low)) if (e := automaton.edits(w)) is not None}
    if not found:
        return 0, 0, 0
    plain = misspelled = quoted = 0
    for m in _WORD.finditer(low):
        e = found.get(m[0])
        if e is None:
            continue
        before, after = low[max(0, m.start() - CONTEXT): m.start()].rpartition("\n")[2], low[m.end(): m.end() + CONTEXT].partition("\n")[0]
        opened = len(_OPEN.findall(before)) - len(_CLOSE.findall(before)) if '"' not in before else before.count('"') % 2
        if opened > 0 and _CLOSE.search(after):
            quoted += 1
        elif e:
            misspelled += 1
        else:
            plain += 1
    return plain, misspelled, quoted


def _features(texts: list[str | None], automaton: TermAutomaton) -> np.ndarray:
    return np.log1p(np.array([hits(t or "", automaton) for t in texts], float).reshape(-1, 3))


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts that hold each word and stem; a word's end is written as a space."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            units = set()
            for word in set(_WORD.findall(text.lower())):
                if len(word) >= STEM:
                    units.add(word + " ")
                    units.update(word[:n] for n in range(STEM, min(len(word), LONGEST_STEM) + 1))
            (toxic if label else clean).update(units)
            (toxic if label else clean)[""] += 1
    units = sorted(toxic)  # what no toxic text holds can't be a term
    yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array([toxic[u] for u in units], pa.int64()), pa.array([0] * len(units), pa.int64())], ["unit", "toxic", "clean"])
    units = sorted(clean)
    yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array([0] * len(units), pa.int64()), pa.array([clean[u] for u in units], pa.int64())], ["unit", "toxic", "clean"])


def learn_toxicity(examples: DataFrame, most_terms: int = 2000) -> ToxicityModel:
    """Learn lexicon and weights from ``examples(text, label)``, a bounded sample.

    The lexicon keeps the ``most_terms`` terms that tell most about the label,
    and a warning says so when there are more.  Without toxic or without clean
    examples it is empty.
    """
    examples = examples.where("text IS NOT NULL AND label IS NOT NULL").select("text", "label")
    counts = examples.mapInArrow(_counted, "unit string, toxic long, clean long").groupBy("unit").sum("toxic", "clean").toDF("unit", "toxic", "clean").where("toxic >= 3 OR unit = ''").cache()
    total = {r.unit: (r.toxic, r.clean) for r in counts.where("unit = ''").collect()}.get("", (0, 0))
    terms: list[str] = []
    if min(total) > 0:
        base, n = total[0] / sum(total), counts.count()
        listed = []
        for unit, toxic, clean in counts.where("unit <> '' AND toxic > 4 * clean").collect():
            share = toxic / (toxic + clean)
            surprise = toxic * math.log(share / base) + (clean * math.log((1 - share) / (1 - base)) if clean else 0)
            if share > base and surprise > math.log(n) + 3:
                listed.append((-round(surprise, 6), -len(unit), unit))
        taken: set[str] = set()
        for _, _, unit in sorted(listed)[: 20 * most_terms]:
            bare = unit.rstrip()
            if len(taken) < most_terms and not any(bare[:k] in taken for k in range(STEM, len(bare) + 1)) and not any(t.startswith(bare) for t in taken):
                taken.add(bare)
                terms.append(bare if unit.endswith(" ") else bare + "*")
    counts.unpersist()
    if len(terms) == most_terms:
        log.warning("the toxicity lexicon is full: %d terms", most_terms)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            x = _features(batch.column("text").to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column("label")], ["a", "b", "c", "label"])

    groups = examples.mapInArrow(seen, "a double, b double, c double, label int").groupBy("a", "b", "c", "label").count().toPandas()
    n = groups["count"].to_numpy()
    x = np.repeat(groups[["a", "b", "c"]].to_numpy(float), n, axis=0)
    return ToxicityModel(terms, fit_logistic(x, np.repeat(groups["label"].to_numpy(float), n), [-3, 5, 3, 0]).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity (0 to 1), toxic_terms, misspelled_terms and quoted_terms.

    Columns of these names are replaced.  A null text scores like an empty one.
    """
    names = ["toxicity", "toxic_terms", "misspelled_terms", "quoted_terms"]
    docs = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, w = TermAutomaton(model.terms), np.array(model.weights)
        for batch in batches:
            found = [hits(t or "", automaton) for t in batch.column(text_col).to_pylist()]
            x = np.array(found, np.int64).reshape(-1, 3)
            p = 1 / (1 + np.exp(-(w[0] + np.log1p(x) @ w[1:])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), *(pa.array(c) for c in x.T)], [*batch.schema.names, *names])

    added = [StructField(name, DoubleType() if name == "toxicity" else LongType()) for name in names]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))
