"""Personal data: patterns against their plain definitions, the tagger's gradient and held-out accuracy.

All names, addresses and numbers here are made up for the tests.
"""

import random
import re

import numpy as np

from thermoflow.llm import personal_data as pii
from thermoflow.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4)) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                spans.append((kind, *m.span()))
    return spans


def test_patterns_keep_their_definitions():
    draw = random.Random(1)
    for _ in range(4000):
        text = "".join(draw.choices(["@", ".", "1", "255", "a", "b", "_", "-", " ", "+", "4111 1111 1111 1111", "(", "é", "٣", "0"], k=draw.randint(0, 25)))
        assert pii.base_spans(text) == plain_spans(text), text


def test_gradient_is_the_slope_of_the_loss():
    draw = np.random.default_rng(0)
    tagger = Tagger(3, np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], dtype=bool), hidden=3)
    codes, tags = draw.integers(0, 9, (4, 6)), np.array([[0, 1, 2, 2, 0, 0]] * 4)
    loss, grads = tagger.gradient(codes, tags)
    for name, g in grads.items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        tagger.weights[name][place] += 1e-5
        slope = (tagger.gradient(codes, tags)[0] - loss) / 1e-5 * codes.size / len(codes)
        tagger.weights[name][place] -= 1e-5
        assert abs(slope - g[place]) < 1e-3 * max(1, abs(slope)), name


def sentence(draw, value):
    words = [draw.choice("call write to the number at or with under about please".split()) for _ in range(10)]
    at = draw.randint(1, 8)
    return " ".join([*words[:at], value, *words[at:]])[:95]


def phone(draw, plus=True):
    return "+1 " * plus + f"({draw.randint(200, 999)}) 555-{draw.randint(0, 9999):04}"


def test_tagger_adds_phones_without_a_plus(spark):
    draw = random.Random(2)
    texts = [sentence(draw, v) for i in range(250) for v in (phone(draw), f"anna.{i}@mail{i % 9}.example.com")]
    rows = [(i, t) for i, t in enumerate(texts)]
    tagger = pii.learn_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    unseen = [sentence(draw, phone(draw, plus=False)) for _ in range(100)]
    clean = [sentence(draw, f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)} 1{draw.randint(0, 9)}:30") for _ in range(100)]
    long = " filler words" * 300
    texts = [None, "", *unseen, *clean, long + unseen[0] + long, phone(draw)]
    df = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pii.find_personal_data(df, tagger, ["doc_id"]).collect()}
    assert found[None].spans == found[1].spans == "" and found[203].n_phone == 1
    assert sum(len(found[i].spans.split(",")) == 1 and found[i].spans.startswith("phone") for i in range(2, 102)) >= 90
    assert sum(found[i].spans != "" for i in range(102, 202)) <= 5
    start = int(found[2].spans.split(":")[1]) if found[2].spans else None
    assert start is None or found[202].spans.startswith(f"phone:{len(long) + start}:")
    hidden = pii.find_personal_data(df.where("doc_id = 203 or doc_id is null"), tagger, ["doc_id"], redacted=True)
    assert {r.doc_id: r.redacted for r in hidden.collect()} == {None: None, 203: "<phone>"}
    assert pii.learn_personal_data(df.where("doc_id = 1")) is None


def test_tagger_adds_short_phones_and_spelled_out_addresses():
    draw = random.Random(3)
    values = [v for i in range(200) for v in (phone(draw), f"anna.{i}@mail{i % 9}.example.com", f"10.{i}.7.{draw.randint(0, 255)}")]
    texts = [sentence(draw, v) for v in values]
    tagger = pii.train_tagger([(t, pii.base_spans(t)) for t in texts])

    def found(make):
        values = [make() for _ in range(50)]
        texts = [sentence(draw, v) for v in values]
        spans = pii.add_spans(texts, [pii.base_spans(t) for t in texts], tagger)
        return sum([t[a:b] for _, a, b in s] == [v] for t, v, s in zip(texts, values, spans, strict=True)), sum(map(bool, spans))

    n = draw.randint
    assert found(lambda: f"{n(600, 799)} {n(100, 999)} {n(100, 999)}")[0] >= 40
    assert found(lambda: f"{draw.choice(['maria', 'wei', 'j.smith'])} [at] example.com")[0] == 50
    assert found(lambda: f"{draw.choice(['maria', 'olga', 'peter'])} at example dot com")[0] >= 25
    assert found(lambda: f"{n(1, 255)}[.]{n(1, 255)}[.]{n(1, 255)}[.]{n(1, 255)}")[0] >= 40
    for clean in (lambda: f"{n(1990, 2030)}-{n(10, 12)}-{n(10, 28)}", lambda: f"{n(1900, 1990)}-{n(1991, 2030)}", lambda: "more at example.com"):
        assert found(clean)[1] <= 3


def test_lists_book_numbers_and_codes_are_left_alone():
    draw = random.Random(5)
    values = [v for i in range(200) for v in (phone(draw), f"anna.{i}@mail{i % 9}.example.com", "4111 1111 1111 1111")]
    texts = [sentence(draw, v) for v in values]
    tagger = pii.train_tagger([(t, pii.base_spans(t)) for t in texts])
    n = draw.randint
    makers = [
        lambda: f"The values were {' '.join(str(n(10, 99)) for _ in range(5))} in the last five runs",
        lambda: f"See ISBN 978-{n(0, 9)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 9)} for a longer account of this",
        lambda: f"Your order {n(100, 999)}-{n(10**6, 10**7)}-{n(10**6, 10**7)} has left the warehouse today",
        lambda: f"The digest {n(2**70, 2**80):x} belongs to the old build and may go",
    ]
    for make in makers:
        texts = [make() for _ in range(100)]
        found = pii.add_spans(texts, [[] for _ in texts], tagger)
        assert sum(map(bool, found)) <= 2, [(t, f) for t, f in zip(texts, found, strict=True) if f][:3]


def test_very_long_digit_runs():
    assert pii.base_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert [s for s in pii.base_spans("9" * 5000 + ".1.1.1") if s[0] == "ip"] == []
    assert pii.base_spans("1.2.3." + "0" * 9000) == [("ip", 0, 9006)]


def test_windows_are_reconciled_over_the_whole_text():
    found = [(1.0, ("phone", 0, 10)), (3.0, ("phone", 5, 20)), (2.5, ("card", 18, 30)), (1.0, ("phone", 40, 50)), (1.0, ("phone", 0, 10))]
    assert pii.reconcile(found, []) == [("phone", 0, 10), ("card", 18, 30), ("phone", 40, 50)]
    assert pii.reconcile(found, [("email", 45, 60)]) == [("phone", 0, 10), ("card", 18, 30)]
