"""Toxicity scores from a lexicon that also catches misspelt terms, weighed by their surroundings.

The lexicon is learnt from labelled texts: words, and stems of words, that toxic texts hold
far more often than others. Its letters form a trie. Levenshtein automata run on the trie
itself: a state is a set of trie nodes with the edits spent to reach them, so one pass over a
word tells its distance to every term at once. Where a term occurs, the words and marks around it tell
quotation and reports from abuse. A small logistic model turns the counts of a text into a score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import once, portions, worker_state
from thermoflow.session import materialize

WORD = re.compile(r"\w+")
#: Stems have this many letters; whole words have at least the first number.
STEM_LETTERS = (4, 10)
#: A term must be this much likelier (natural logarithm) under its own toxic share than under that of all texts.
EVIDENCE = 13.0
#: Characters looked at on each side of a term, and what speaks for quotation or report in them.
AROUND = 60
OPENING, CLOSING = re.compile(r"(?:^|[\s(\[:,-])[\"'“„«‘‹]+(?=\S)"), re.compile(r"(?<=\S)[\"'”“»’›]+(?:$|[\s)\],.;:!?-])")
REPORTING = re.compile(
    r"\b(?:said|says|wrote|called|quote[ds]?|word|term|slur|insult|sagte|schrieb|nannte|wort|beleidigung|"
    r"dit|écrit|traité|mot|terme|insulte|dijo|escribió|llamó|palabra|término|insulto)\b")
ADDRESSING = re.compile(r"\b(?:you|your|you're|du|dich|dein|ihr|tu|toi|ton|vous|eres|tú|usted|ustedes)\b")
#: Logistic weights before any evidence: constant, terms meant, terms quoted, misspelt terms meant, terms per hundred words.
PRIOR = np.array([-4.0, 3.0, 0.3, 1.5, 0.5])


def edits_allowed(term: str) -> int:
    """Misspellings looked for: none in short terms, which are close to too many other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Trie:
    """Nodes numbered from 0 (the root), with their children, terms that end there and edits worth spending below."""

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        self.edits = [0]
        for term in sorted(words):
            self.word[self._add(term, edits_allowed(term))] = term
        for term in sorted(stems):
            self.stem[self._add(term, 0)] = term

    def _add(self, term: str, edits: int) -> int:
        node = 0
        self.edits[0] = max(self.edits[0], edits)
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.word.append(None)
                self.stem.append(None)
                self.edits.append(0)
            node = self.children[node][letter]
            self.edits[node] = max(self.edits[node], edits)
        return node


class State(dict):
    """What may follow each letter after some reading; ``found`` is the nearest term if the word ends here."""

    def __init__(self, matcher: Matcher, places: frozenset[tuple[int, int]]):
        super().__init__()
        self.matcher, self.places = matcher, places
        trie = matcher.trie
        self.stem = min((trie.stem[n] for n, e in places if not e and trie.stem[n]), default=None)
        ends = [(e, trie.word[n]) for n, e in places if trie.word[n] and e <= edits_allowed(trie.word[n])]
        self.found = (self.stem, 0) if self.stem else min(ends, default=(0, None))[::-1]

    def __missing__(self, letter: str | None) -> State:
        if letter is not None and letter not in self.matcher.letters:
            return self[None]  # all letters that no term has lead to the same state
        following = self.matcher.state(self.matcher.step(self.places, letter))
        self[letter] = following
        return following


class Matcher:
    """The automaton of all words within reach of the lexicon; states are made when first needed."""

    def __init__(self, words: list[str], stems: list[str], ordinary: set[str] = frozenset()):
        self.trie, self.ordinary = Trie(words, stems), ordinary
        self.letters = {c for term in [*words, *stems] for c in term}
        self.states: dict[frozenset, State] = {}
        self.start = self.state(self._skip({(0, 0)}))

    def state(self, places: frozenset[tuple[int, int]]) -> State:
        if places not in self.states:
            self.states[places] = State(self, places)
        return self.states[places]

    def _skip(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the nodes reached by leaving out letters, and keep the fewest edits per node."""
        least: dict[int, int] = {}
        waiting = list(places)
        while waiting:
            node, edits = waiting.pop()
            if edits <= self.trie.edits[node] and edits < least.get(node, 99):
                least[node] = edits
                waiting += [(child, edits + 1) for child in self.trie.children[node].values()]
        return frozenset(least.items())

    def step(self, places: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
        reached = set()
        for node, edits in places:
            reached.add((node, edits + 1))
            reached.update((child, edits + (c != letter)) for c, child in self.trie.children[node].items())
        return self._skip(reached)

    def find(self, word: str) -> tuple[str | None, int]:
        """The nearest term and its distance, or None; ordinary words are not taken for misspelt terms."""
        state = self.start
        for letter in word:
            state = state[letter]
            if state.stem:
                return state.found
            if not state.places:
                return None, 0
        term, edits = state.found
        return (None, 0) if edits and word in self.ordinary else (term, edits)


def is_quoted(before: str, after: str) -> bool:
    """Whether the surroundings of a term speak for quotation or report rather than abuse."""
    opened = [m.start() for m in OPENING.finditer(before + "x")]
    closed = [m.start() for m in CLOSING.finditer(before)]
    inside = bool(opened) and bisect_right(closed, opened[-1]) == len(closed) and CLOSING.search("x" + after) is not None
    score = 2 * inside + bool(REPORTING.search(before) or REPORTING.search(after)) - bool(ADDRESSING.search(before[-20:] + " " + after[:20]))
    return score > 0


def text_counts(text: str, matcher: Matcher) -> list[float]:
    """The model's inputs for a text, in the order of ``PRIOR``."""
    text = text.lower()
    words = WORD.findall(text)
    known = {w: found for w in set(words) if (found := matcher.find(w))[0]}
    meant = quoted = misspelt = 0
    if known:
        for m in WORD.finditer(text):
            if m[0] in known:
                if is_quoted(text[max(0, m.start() - AROUND) : m.start()], text[m.end() : m.end() + AROUND]):
                    quoted += 1
                elif known[m[0]][1]:
                    misspelt += 1
                else:
                    meant += 1
    return [1.0, log1p(meant), log1p(quoted), log1p(misspelt), log1p(100 * (meant + misspelt) / max(1, len(words)))]


def fit(inputs: np.ndarray, toxic: np.ndarray, trust: float = 1.0) -> np.ndarray:
    """Logistic weights that stay near ``PRIOR`` where the texts say little; Newton's method."""
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - toxic) + trust * (weights - PRIOR)
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + trust * np.eye(len(PRIOR)), slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def evidence(toxic: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    """Log-likelihood gain of a term's own toxic share over that of all texts; 0 for terms of clean texts."""
    share, own = toxic_texts / (toxic_texts + clean_texts), toxic / (toxic + clean)
    if own <= share:
        return 0.0
    return toxic * log(own / share) + (clean * log((1 - own) / (1 - share)) if clean else 0.0)


def choose_terms(counts: dict[str, tuple[int, int]], toxic_texts: int, clean_texts: int) -> tuple[list[str], list[str]]:
    """Words and stems with enough evidence. ``counts`` holds toxic and clean texts per stem, and per word with a space after it.

    The strongest term comes first, the longest among equals; terms that begin with a chosen one, or
    begin it, are left out. A term whose texts nearly all hold it as a whole word is a word.
    """
    gain = {t: evidence(a, b, toxic_texts, clean_texts) for t, (a, b) in counts.items()}
    words, stems, beginnings = [], [], set()
    for term in sorted((t for t in gain if gain[t] >= EVIDENCE), key=lambda t: (-gain[t], -len(t), t)):
        name = term.rstrip(" ")
        starts = {name[:i] for i in range(1, len(name) + 1)}
        if name in beginnings or not starts.isdisjoint([*words, *stems]):
            continue
        beginnings |= starts
        whole = term != name or 5 * counts.get(name + " ", (0, 0))[0] >= 4 * counts[name][0]
        (words if whole else stems).append(name)
    return sorted(words), sorted(stems)


def terms_of(text: str) -> dict[str, set[str]]:
    """The distinct words of a text, each with a space after it, and their stems, with the words that stand before them."""
    words = WORD.findall(text.lower())
    least, most = STEM_LETTERS
    terms: dict[str, set[str]] = {}
    for before, word in set(zip(["", *words], words, strict=False)):
        if len(word) >= least:
            for term in (word + " ", *(word[:n] for n in range(least, min(most, len(word)) + 1))):
                terms.setdefault(term, set()).add(before)
    return terms


class ToxicityModel:
    """A lexicon with the ordinary words close to it, and the weights of a text's counts."""

    def __init__(self, words: list[str], stems: list[str], ordinary: set[str], weights: np.ndarray = PRIOR):
        self.words, self.stems, self.ordinary, self.weights = words, stems, ordinary, weights

    def matcher(self) -> Matcher:
        return Matcher(self.words, self.stems, self.ordinary)


def _term_texts(texts: DataFrame, terms: set[str] | None = None) -> DataFrame:
    """In how many texts each term (of ``terms``, if given) occurs, added up within each task first."""
    state = worker_state(texts.sparkSession, terms=terms)

    def count(batches):
        found: dict[str, int] = {}
        for _, some in portions(batches, "text"):
            for text in some:
                present = terms_of(text).keys()
                for term in present if state.value["terms"] is None else present & state.value["terms"]:
                    found[term] = found.get(term, 0) + 1
            if len(found) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])
                found = {}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _term_places(texts: DataFrame, terms: set[str]) -> DataFrame:
    """After how many different words each of ``terms`` occurs: all copies of a passage count once."""
    state = worker_state(texts.sparkSession, terms=terms)

    def pair(batches):
        for _, some in portions(batches, "text"):
            pairs = {(t, b) for text in some for t, before in terms_of(text).items() if t in state.value["terms"] for b in before}
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in range(2)], ["term", "before"])

    return texts.select("text").mapInArrow(pair, "term string, before string").distinct().groupBy("term").agg(F.count("*").alias("n"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts: int = 6_000) -> ToxicityModel:
    """Learn from about ``texts`` toxic and as many other labelled documents, drawn by a hash of their id.

    Rows with a null label, id or text are not used. Where nothing is labelled toxic the lexicon is empty,
    and every text gets the same low score.
    """
    spark = documents.sparkSession
    told = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_toxic")).where("_toxic is not null")
    totals = {bool(r[0]): r[1] for r in told.groupBy(F.col("_toxic") == 1).count().collect()}
    share = {t: int(1e6 * min(1.0, texts / n)) for t, n in totals.items()}
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    drawn = told.where(place < F.when(F.col("_toxic") == 1, share.get(True, 0)).otherwise(share.get(False, 0)))
    sample = materialize(
        documents.where(F.col(text_col).isNotNull()).join(F.broadcast(drawn), id_col)
        .select(F.col(text_col).alias("text"), (F.col("_toxic") == 1).alias("toxic")))
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic_texts or not clean_texts:
        return ToxicityModel([], [], set())
    # A term of so few texts cannot reach the evidence asked for; this also bounds how many terms are collected.
    least = max(EVIDENCE / log((toxic_texts + clean_texts) / toxic_texts), 0.005 * toxic_texts)
    often = {r.term: r.n for r in _term_texts(sample.where("toxic")).where(F.col("n") >= least).collect()}
    places = {r.term: r.n for r in _term_places(sample.where("toxic"), set(often)).collect()}
    clean = {r.term: r.n for r in _term_texts(sample.where("not toxic"), set(often)).collect()}
    counts = {t: (min(n, places.get(t, 0)), clean.get(t, 0)) for t, n in often.items()}
    words, stems = choose_terms(counts, toxic_texts, clean_texts)

    lexicon = worker_state(spark, terms=(words, stems))

    def near(batches):
        matcher, found = Matcher(*lexicon.value["terms"]), set()
        for _, some in portions(batches, "text"):
            found.update(w for w in set().union(*(WORD.findall(t.lower()) for t in some)) if matcher.find(w)[1])
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["word"])

    ordinary = {r.word for r in sample.where("not toxic").select("text").mapInArrow(near, "word string").distinct().collect()}
    model = ToxicityModel(words, stems, ordinary)
    rows = _with_counts(sample, model, ["toxic"], "text").collect()
    model.weights = fit(np.array([r.counts for r in rows]), np.array([r.toxic for r in rows], dtype=float))
    return model


def _with_counts(documents: DataFrame, model: ToxicityModel, keep: list[str], text_col: str) -> DataFrame:
    state = worker_state(documents.sparkSession, model=(model.words, model.stems, model.ordinary))

    def count(batches):
        matcher = once(state, "matcher", lambda s: Matcher(*s["model"]))
        for part, texts in portions(batches, text_col):
            counts = pa.array([text_counts(t, matcher) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), counts], [*keep, "counts"])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return documents.select(*dict.fromkeys([*keep, text_col])).mapInArrow(count, f"{fields}, counts array<double>")


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """The columns ``keep`` of every row with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are looked at, and only they; null texts count as empty and get the score of a text without any term.
    """
    weighed = sum((F.col("counts")[i] * float(w) for i, w in enumerate(model.weights)), F.lit(0.0))
    score = 1 / (1 + F.exp(-weighed))
    counted = _with_counts(documents, model, keep, text_col)
    return counted.select(*(F.col(f"`{c}`") for c in keep), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
