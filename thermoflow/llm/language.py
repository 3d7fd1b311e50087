"""Language identification of whole texts, including texts that mix languages.

Each word is scored per language by its letter trigrams. The scripts a language is written
in narrow its candidates. A Viterbi pass with a penalty for every switch then labels spans
of words, so that single odd words do not break a span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.tasks import once, portions, worker_state

#: First code points of letter ranges and the script that starts there.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "southeast-asian"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2C00, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xA960, "hangul"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPTS]
FEATURES = 1 << 16
SWITCH_PENALTY = 20.0
#: Letters of a script that a language must show in a thousand to count as written in it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"


def script(word: str) -> str:
    return SCRIPTS[bisect_right(SCRIPT_STARTS, ord(word[0])) - 1][1]


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of non-empty words with a mark at either end, and where each word's begin."""
    joined = np.frombuffer("".join(f"\1{w}\2" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    firsts = np.cumsum(lengths + 2) - lengths - 2
    mixed = (joined[:-2] * np.uint64(0x9E3779B1) + joined[1:-1]) * np.uint64(0x85EBCA77) + joined[2:]
    hashed = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    inside = np.ones(len(hashed) + 2, dtype=bool)
    inside[np.cumsum(lengths + 2) - 1] = inside[np.cumsum(lengths + 2) - 2] = False
    return hashed[inside[:-2]], firsts - 2 * np.arange(len(words))


class LanguageModel:
    """Trigram weights and scripts per language, learned from labelled texts."""

    def __init__(self, labelled: list[tuple[str, str]]):
        counts: dict[str, Counter] = defaultdict(Counter)
        for language, text in labelled:
            counts[language].update(letters(w) for w in text.lower().split())
        self.languages = sorted(counts)
        weights = np.zeros((FEATURES, len(self.languages)), dtype=np.float32)
        self.scripts: dict[str, np.ndarray] = {}
        for k, language in enumerate(self.languages):
            words = [w for w in counts[language] if w]
            times = np.array([counts[language][w] for w in words], dtype=np.float64)
            total = np.zeros(FEATURES)
            if words:
                hashed, firsts = trigrams(words)
                total = np.bincount(hashed, np.repeat(times, np.diff([*firsts, len(hashed)])), FEATURES)
            weights[:, k] = np.log((total + 0.5) / (total.sum() + 0.5 * FEATURES))
            seen = Counter()
            for word, n in zip(words, times, strict=True):
                seen[script(word)] += n * len(word)
            for name, n in seen.items():
                if n >= SCRIPT_SHARE * sum(seen.values()):
                    self.scripts.setdefault(name, np.zeros(len(self.languages), dtype=bool))[k] = True
        self.weights = weights - weights.max(axis=1, keepdims=True, initial=-99) if self.languages else weights

    def score(self, words: list[str]) -> np.ndarray:
        """Log weight of each word per language, zero for words without letters."""
        scores = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        spelled = [(i, s) for i, s in enumerate(map(letters, words)) if s]
        if spelled:
            hashed, firsts = trigrams([s for _, s in spelled])
            rows = np.add.reduceat(self.weights[hashed], firsts, axis=0)
            for row, (_, s) in zip(rows, spelled, strict=True):
                candidates = self.scripts.get(script(s))
                if candidates is not None:
                    row[~candidates] -= 100
            scores[[i for i, _ in spelled]] = rows
        return scores


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language index of each word that maximises the scores less a penalty for each switch."""
    main = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, [main]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), main)  # no run of words gains enough elsewhere to pay for its switches
    value = [0.0] * scores.shape[1]
    begun: list[list[int]] = [[] for _ in value]  # where a path last switched to each language,
    left: list[list[int]] = [[] for _ in value]  # and from which one
    for i, row in enumerate(scores.tolist()):
        top = max(value)
        least = top - penalty
        if min(value) < least:
            best = value.index(top)
            for k, v in enumerate(value):
                if v < least:
                    value[k] = least
                    begun[k].append(i)
                    left[k].append(best)
        value = list(map(add, value, row))
    path, end, language = np.empty(len(scores), dtype=np.int64), len(scores), value.index(max(value))
    while end:
        last = bisect_right(begun[language], end - 1) - 1
        start = begun[language][last] if last >= 0 else 0
        path[start:end] = language
        end, language = start, left[language][last] if last >= 0 else language
    return path


class Labeller:
    """Labels texts with a model, keeping the scores of the words met so far."""

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        self.model, self.limit = model, limit
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)), dtype=np.float32)
        self.spelled = np.zeros(0, dtype=bool)

    def label(self, texts: list[str]) -> list[tuple[str, float, list[tuple[str, int, int]]]]:
        """(language, share of words in it, spans) per text; a span is a language and its first and last word."""
        words = [t.lower().split() for t in texts]
        if len(self.places) > self.limit:
            self.__init__(self.model, self.limit)
        new = list(set().union(*words) - self.places.keys()) if words else []
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, self.model.score(new)])
        self.spelled = np.concatenate([self.spelled, np.array([bool(letters(w)) for w in new], dtype=bool)])
        return [self.label_words(np.fromiter(map(self.places.__getitem__, w), dtype=np.int64, count=len(w))) for w in words]

    def label_words(self, places: np.ndarray) -> tuple[str, float, list[tuple[str, int, int]]]:
        spelled = self.spelled[places]
        if not spelled.any() or not self.model.languages:
            return UNKNOWN, 0.0, []
        path, names = best_path(self.scores[places]), self.model.languages
        counts = np.bincount(path[spelled], minlength=len(names))
        firsts = np.flatnonzero(np.diff(path, prepend=-1)).tolist()
        spans = [(names[path[a]], a, b - 1) for a, b in zip(firsts, [*firsts[1:], len(path)], strict=True)]
        return names[int(counts.argmax())], float(counts.max() / counts.sum()), spans


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 400) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` texts of each language, drawn by a hash of the id.

    Rows with a null text or language are not used. Without labelled rows the model knows
    no language and labels every text ``und``.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(F.col(id_col)), id_col)
    drawn = usable.select(id_col, lang_col).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_per_language)
    texts = usable.select(id_col, text_col).join(F.broadcast(drawn), id_col)
    return LanguageModel([(r[0], r[1]) for r in texts.select(lang_col, text_col).orderBy(id_col).collect()])


def label_languages(documents: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text",
                    spans: bool = True) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred``, ``score`` and, if asked for, ``spans``.

    ``lang_pred`` is the language of most words, ``score`` their share. Texts that are
    null or have no letter get ``und`` and 0. Spans hold word numbers from 0, words being
    separated by white space. Only the text is looked at.
    """
    state = worker_state(documents.sparkSession, model=(model.languages, model.weights, model.scripts))

    def load(values: dict) -> Labeller:
        known = LanguageModel([])
        known.languages, known.weights, known.scripts = values["model"]
        return Labeller(known)

    def label(batches):
        labeller = once(state, "labeller", load)
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        for part, texts in portions(batches, text_col):
            found = labeller.label(texts)
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            if spans:
                columns.append(pa.array([[dict(zip(("lang", "first_word", "last_word"), s, strict=True)) for s in f[2]]
                                         for f in found], kind))
            names = ["lang_pred", "score", "spans"][: len(columns)]
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *columns], [*keep, *names])

    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    outputs = "lang_pred string, score double" + ", spans array<struct<lang:string,first_word:int,last_word:int>>" * spans
    return documents.select(*dict.fromkeys([*keep, text_col])).mapInArrow(label, f"{fields}, {outputs}")
