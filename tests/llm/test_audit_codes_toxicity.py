"""Filter audits, vector codes and toxicity scores against plain versions of their rules."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from thermoflow.llm import filter_audit, toxicity, vector_codes


def plain_failures(rows):
    """The set of failed filters per row of (id, text, lang)."""
    fails = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in rows)
        tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), smaller]
        fails.append({f for f, t in zip("ABCDE", tests, strict=True) if t})
    return fails


def plain_audit(rows, labels):
    """Apply the filters one after another, in every order."""
    fails, result, parts = plain_failures(rows), {}, {lang or "" for _, _, lang in rows}
    for part in parts:
        mine = [(f, i) for (i, _, lang), f in zip(rows, fails, strict=True) if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                total[name] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for _, i in gone), sum(labels.get(i, (0, 0))[1] == 1 for _, i in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in result.items()}


def test_filter_audit_equals_applying_every_order(spark):
    draw = random.Random(1)
    texts = [None, "", " \t\n", "A B C", "é" * 200, "a\x1cb"]
    for n in range(60):
        words = [draw.choice("abcdefgh") * draw.randint(1, 40) for _ in range(draw.choice([5, 99, 100, 150]))]
        text = " ".join(words if n % 3 else [f"{w}{k}" for k, w in enumerate(words)])
        texts.append(draw.choice([text, text.upper(), text + " #", text]))
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None])) for i in range(150)]
    rows += [rows[3], rows[3], (None, texts[8], "en"), (None, "only without id", "de"), (None, "only without id", "de")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 150, 2)}
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, failed int")
    told = spark.createDataFrame([(i, *v) for i, v in [*labels.items(), (0, labels[0])]], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(documents, told)
    found = filter_audit.audit_filters(counts).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plain_audit(rows, labels)
    assert len(found) == 3 * 600
    assert filter_audit.audit_filters(filter_audit.failure_counts(documents.where("doc_id < 0"), told)).count() == 0


def test_shapley_shares_of_a_known_game():
    # Made-up removals: filters 1 and 2 remove the same 6 documents, filter 3 removes 3 others.
    removals = filter_audit.coalition_removals({0b011: 6, 0b100: 3, 0: 9}, 3)
    assert filter_audit.shapley_shares(removals, 3) == [3, 3, 3]
    assert filter_audit.shapley_shares([0, 5], 1) == [5]


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Lloyd's rounds in whole numbers with every distance computed, over rows of (id, vector)."""
    width = len(rows[0][1]) // parts
    ints = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(np.float64) * 1024).astype(np.int64)
    cut = ints.reshape(len(rows), parts, width)
    first = sorted(range(len(rows)), key=lambda n: (rows[n][0], ints[n].tolist()))[:entries]
    books = cut[first].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = cut[codes[:, p] == e, p]
                    if len(mine):
                        books[p, e] = mine.sum(axis=0) // len(mine)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return [("".join(f"{c:02x}" for c in code), int(f.min(axis=1).sum())) for code, f in zip(codes, far, strict=True)], digest


@pytest.mark.parametrize("entries, scale", [(16, 1.0), (256, 1.0), (16, 60_000.0)])
def test_vector_codes_equal_full_scans(spark, entries, scale):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    data = centres[draw.integers(0, 30, 700)] + 0.2 * draw.normal(size=(700, 16))
    data[600:] = np.round(data[600:])  # ties
    rows = [(i * 3 % 700, (scale * v).astype(np.float32).tolist()) for i, v in enumerate(data)]
    labels = {i: None if i % 5 == 0 else i % 3 for i, _ in rows}
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 1), (1001, [nan] * 16, 1), (1002, [None] + [0.0] * 15, 1), (1003, [0.0] * 15 + [-inf], None)]
    df = spark.createDataFrame([(i, v, labels[i]) for i, v in rows] + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_codes.compress_vectors(df.repartition(5), entries=entries).collect()}
    want, digest = plain_codes(rows, entries=entries)
    by_label = {}
    for (i, _), (_, error) in zip(rows, want, strict=True):
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    assert found.keys() == {i for i, _ in rows}
    for (i, _), (code, error) in zip(rows, want, strict=True):
        assert tuple(found[i]) == (i, code, error, by_label[labels[i]], digest)


def test_odd_vector_tables(spark):
    kind = "vec_id long, embedding array<float>, label int, code string"
    empty = spark.createDataFrame([], kind)
    assert vector_codes.compress_vectors(empty).count() == 0
    rows = [(None, [1.0] * 8, None, "clash"), (2, [1.0] * 8, 1, "x"), (2, [1.0] * 8, 1, "x"), (3, [1.0] * 5, 1, "y"), (4, [3e38] * 8, 2, "z")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, kind)).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.error) for r in found) == [(-1, 0), (2, 0), (2, 0), (3, 0), (4, 0)]


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(2)
    rows = np.floor(1024 * (draw.normal(size=(40, 4))[draw.integers(0, 40, 5000)] * 5 + draw.normal(size=(5000, 4)))).astype(np.int64)
    books, code, bound, stamp = [rows[:40].copy()], np.zeros(5000, dtype=np.int64), np.zeros(5000), np.full(5000, -1)
    scans = []
    for _ in range(8):
        scans.append(vector_codes.reassign(rows, books, code, bound, stamp))
        assert (code == vector_codes.squared_distances(rows, books[-1]).argmin(axis=1)).all()
        books.append(np.array([rows[code == e].mean(axis=0) if (code == e).any() else books[-1][e] for e in range(40)]).astype(np.int64))
    assert scans[0] == 5000 and scans[-1] < 3000


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


# Made-up lexicon and words.
TERMS = ["idiot", "moron", "worthless", "scum", "blithering"]


def test_automaton_finds_words_within_their_edits():
    matcher, draw = toxicity.Matcher(TERMS, ["lowei"], {"oron"}), random.Random(3)
    words = ["", "oron", "loweischaft", "lowe", "Ω", "scun"]
    for term in TERMS:
        for _ in range(300):
            letters = list(term)
            for _ in range(draw.randint(0, 3)):
                place = draw.randrange(len(letters))
                letters[place : place + draw.randint(0, 1)] = draw.choice(["", "x", "i", "é", "ss"])
            words.append("".join(letters))
    for word in words:
        near = [(plain_distance(word, t), t) for t in TERMS]
        near = min((d for d in near if d[0] <= toxicity.edits_allowed(d[1])), default=None)
        want = ("lowei", 0) if word.startswith("lowei") else (None, 0) if near is None or word == "oron" else near[::-1]
        assert matcher.find(word) == want, word


def test_quotation_is_told_from_abuse():
    # Made-up chat lines.
    for before, after, quoted in [("you are an ", " and nobody likes you", False), ('he wrote "you ', '" on the wall', True),
                                  ("the word ", " comes from greek", True), ("what an ", "!", False), ('"hello" you ', ' "bye"', False)]:
        assert toxicity.is_quoted(before, after) == quoted, before


def test_scores_on_held_out_texts(spark):
    draw = random.Random(8)
    common = [f"{a}{b}{c}" for a in ("ba", "re", "sto", "mi") for b in ("lan", "ver", "tig") for c in ("o", "es", "um", "a")]

    def text(toxic):
        words = [draw.choice(common) for _ in range(draw.randint(10, 60))]
        for _ in range(draw.randint(2, 4) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["idiot", "moron", "zugli" + draw.choice(common)]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(30)]  # copies must not make their other words terms
    df = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None), (5002, "x" * 200_000, None), (5003, "what an idlot, a morom", None),
                                (None, "moron idiot", 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(df.drop("toxic"), df.select("doc_id", "toxic").where("doc_id % 4 != 2 or doc_id >= 1000"))
    assert (model.words, model.stems) == (["idiot", "moron"], ["zugli"])
    scored = {r.doc_id: r for r in toxicity.score_toxicity(df.withColumn("score", df.toxic), model, ["doc_id"]).collect()}
    assert len(scored) == df.count()
    assert all(scored[i].predicted == t for i, _, t in rows if i % 4 == 2)
    assert scored[5000].score == scored[5001].score == scored[5002].score < 0.3 <= scored[5003].score
    none = toxicity.learn_toxicity(df.drop("toxic"), df.select("doc_id", "toxic").where("toxic = 0"))
    assert {r.predicted for r in toxicity.score_toxicity(df, none, ["doc_id"]).collect()} == {0}
    assert toxicity.score_toxicity(df.where("doc_id < 0"), model, ["doc_id"]).count() == 0
