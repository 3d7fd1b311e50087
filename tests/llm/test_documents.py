"""Near duplicates, languages, licences and order fingerprints on small built texts and by brute force."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from thermoflow.llm import language, licenses, order_minhash, simhash
from thermoflow.llm.components import connected_components


def made_up(words, seed, vocabulary="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) + str(draw.randint(0, 50)) for _ in range(words))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    """Smallest value reachable over values at most max_bits apart."""
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in low:
            for b in low:
                if (a ^ b).bit_count() <= max_bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_near_duplicate_groups(spark):
    long = made_up(400, 1)
    texts = [None, "", " \t\n", "One", "one", "one two", "É é", long, long.upper(), long + " end", long.replace("beta1 ", "x ", 1),
             made_up(400, 2), long, "a\x1cb c d e"]
    df = spark.createDataFrame([(i if i != 4 else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicate_groups(df).collect()
    prints = [plain_fingerprint(t or "") for t in texts]
    low = plain_groups(set(prints), 3)
    ids = {}
    for i, p in enumerate(prints):
        if i != 4:
            ids[low[p]] = min(i, ids.get(low[p], i))
    want = sorted((i if i != 4 else -1, f"{p:016x}", ids[low[p]]) for i, p in enumerate(prints))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint, r.component_id) for r in rows) == want
    kept = simhash.drop_near_duplicates(df.union(df))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(ids.values()))
    assert simhash.drop_near_duplicates(df.where("doc_id < 0")).count() == 0


def test_sharded_search_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 300)
    monkeypatch.setattr(simhash, "LEAF_FINGERPRINTS", 16)
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(1200)}
    for value in list(values)[:200]:
        for _ in range(draw.randint(1, 4)):  # chains of values up to three bits apart
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3)))
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "_fingerprint long")
    links = simhash.fingerprint_links(prints, 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    low = plain_groups(values, 3)
    groups, want = {}, {}
    for v, s in zip(values, signed, strict=True):
        groups[found.get(s, s)] = groups.get(found.get(s, s), set()) | {v}
        want[low[v]] = want.get(low[v], set()) | {v}
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_path(spark):
    path = [(a, b) for a, b in pairwise(random.Random(1).sample(range(60), 60))] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 60)} | {101: 100}


LATIN = {"xx": "the then there with what house mouse".split(), "yy": "der die das nicht über schön haus maus".split()}


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(0)
    rows = [(i, " ".join(draw.choices(LATIN[k], k=30)), k) for i, k in enumerate(["xx", "yy"] * 40)]
    rows += [(100 + i, "привет это мир и дом", "cy") for i in range(5)] + [(200, None, "xx"), (201, "text", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_and_mixed_spans(spark, labelled):
    model = language.learn_languages(labelled, texts_per_language=20)
    assert model.languages == ["cy", "xx", "yy"]
    x, y = " ".join(LATIN["xx"] * 4), " ".join(LATIN["yy"] * 5)
    texts = [None, "", "123 !!", x, y, f"{x} {y}", "Мир, дом!", f"{x} haus {x}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language.label_languages(df, model, ["doc_id"]).collect()}
    assert [rows[i].lang_pred for i in range(8)] == ["und", "und", "und", "xx", "yy", "yy", "cy", "xx"]
    assert [tuple(s) for s in rows[5].spans] == [("xx", 0, 27), ("yy", 28, 67)]
    assert len(rows[7].spans) == 1 and rows[0].score == 0 and rows[3].score == 1
    nothing = language.learn_languages(labelled.where("lang is null"))
    assert {r.lang_pred for r in language.label_languages(df, nothing, ["doc_id"]).collect()} == {"und"}


def test_short_cut_equals_the_full_path(monkeypatch):
    draw = np.random.default_rng(2)
    for _ in range(200):
        scores = -draw.exponential(3, size=(draw.integers(1, 30), 3)) * draw.integers(0, 2, size=3)
        path = language.best_path(scores, 4.0)

        def worth(p, scores=scores):
            return scores[np.arange(len(p)), p].sum() - 4.0 * (np.diff(p) != 0).sum()

        best = scores[0]
        for row in scores[1:]:
            best = np.maximum(best, best.max() - 4.0) + row
        assert worth(path) == pytest.approx(best.max())


def test_licence_notices(spark):
    mit = licenses.TEMPLATES[0][1].replace("[[", "").replace("]]", "")
    texts = {
        0: (None, 0, 0, "", "", 0.0),
        1: ("The MIT-License, the mit license!", 6, 2, "mit", "mit", 0.5),
        2: (mit, None, 0, "", "mit", 1.0),
        3: (mit.replace("(including the next paragraph)", ""), None, 0, "", "mit", 1.0),
        4: (mit.replace("free of charge", "for a fee"), None, 0, "", "", 0.0),
        5: ("Licensed under CC BY-NC 4.0.", 7, 0, "", "cc-by-nc", 1.0),
        6: ("licensed under the GNU General Public License, version 3. Apache License", 11, 2, "apache,gpl", "apache,gpl", 1.0),
        7: ("the permit license and xmit license émit license", 8, 0, "", "", 0.0),
    }
    df = spark.createDataFrame([(i, t[0], "clash") for i, t in texts.items()], "doc_id long, text string, labels string")
    for r in licenses.scan_licenses(df, ["doc_id"]).collect():
        _, n_words, *want = texts[r.doc_id]
        assert [r.n_base, r.base_labels, r.labels, r.score] == want
        assert n_words is None or r.n_words == n_words
        assert (r.first_word is None) == (r.n_base == 0)
        if r.doc_id == 1:
            assert (r.first_word, r.last_word) == (1, 4)


def labels_of(text):
    words = licenses.words_of(text)
    return {label for label, markup in licenses.TEMPLATES if licenses.Template(markup).matches(words)}


def test_common_licences_are_told_apart():
    holder = "THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    end = licenses.BSD_DISCLAIMER.replace("{20}", holder)
    two = licenses.BSD.replace("{1}", "1.")
    three = two + "3. Neither the name of the copyright holder" + licenses.NO_ENDORSEMENT.split("{20}")[1]
    assert labels_of(two + end) == {"bsd-2-clause"} and labels_of(three + end) == {"bsd-3-clause"}
    assert labels_of(two) == labels_of(two + end.replace("ARE DISCLAIMED", "ARE GRANTED")) == set()
    assert labels_of(licenses.UNLICENSE.replace("{20}", "THE AUTHORS")) == {"unlicense"}
    assert labels_of("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""") == {"mpl"}
    short = {"CC BY-SA 4.0": "cc-by-sa", "a CC BY 2.5 license": "cc-by", "CC BY-NC-SA 3.0": "cc-by-nc-sa", "CC BY-NC": "cc-by-nc",
             "a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
             "a Creative Commons Attribution 4.0 International License": "cc-by",
             "the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd"}
    assert {text: labels_of(f"This work is licensed under {text}.") for text in short} == {t: {label} for t, label in short.items()}


def test_mandatory_disclaimers_are_needed():
    isc = next(markup for label, markup in licenses.TEMPLATES if label == "isc").replace("[[", "").replace("]]", "")
    isc = isc.replace("{20} WARRANTIES", "THE AUTHOR DISCLAIMS ALL WARRANTIES").replace("{20}", "THE AUTHOR")
    mit = licenses.MIT.replace("[[", "").replace("]]", "").replace("{20}", "THE AUTHORS OR COPYRIGHT HOLDERS")
    for label, text in {"isc": isc, "mit": mit}.items():
        assert labels_of(text) == {label}
        assert labels_of(text.replace("BE LIABLE", "BE FREE")) == labels_of(text[: text.index("THE SOFTWARE IS")]) == set()


def test_order_fingerprints(spark):
    texts = [None, "", "abc", "abcdefgh", made_up(300, 1), made_up(300, 1), made_up(300, 9), "y" * 5000, "ü😀" * 50] * 3
    rows = [(i * 7 if i else None, t, "clash") for i, t in enumerate(texts)] + [(14, "again", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars string")
    found = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in order_minhash.fingerprint_with_edits(df.repartition(5)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(found) == len(rows)
    for (key, text, _), (_, after, _) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        r = found[key, len(text), hashlib.sha256(edited.encode()).hexdigest()]
        assert r.fingerprint == order_minhash.sketch(text).tobytes().hex()
        assert r.edited_fingerprint == order_minhash.sketch(edited).tobytes().hex()
        if len(text) > 1000 and after != text:
            assert 0.4 < r.near_edited and r.near_next < 0.4
    assert order_minhash.fingerprint_with_edits(df.where("doc_id < 0")).count() == 0


def test_order_matters():
    parts = [made_up(40, i) for i in range(8)]
    text, moved = " ".join(parts), " ".join(reversed(parts))
    assert order_minhash.likeness(*map(order_minhash.sketch, (text, text + " x"))) > 0.9
    assert order_minhash.likeness(*map(order_minhash.sketch, (text, moved))) < 0.85


def test_order_matters_in_short_texts():
    """Over many texts with swapped halves, bands agree as often as pairs of k-mers keep their order."""
    for size in (50, 100, 150):
        agreed, kept = [], []
        for seed in range(150):
            text = made_up(40, seed)[:size]
            swapped = text[size // 2 :] + text[: size // 2]
            a, b = ({t[i : i + 8]: i for i in range(size - 7)} for t in (text, swapped))
            common, every = sorted(a.keys() & b.keys(), key=a.get), len(a.keys() | b.keys())
            same = sum(b[x] < b[y] for i, x in enumerate(common) for y in common[i + 1 :])
            kept.append(same / (every * (every - 1) / 2))
            agreed.append(order_minhash.likeness(order_minhash.sketch(text), order_minhash.sketch(swapped)) ** 2)
        assert np.mean(agreed) == pytest.approx(np.mean(kept), abs=0.04), size
