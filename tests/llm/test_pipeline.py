"""What each stage of the corpus pipeline keeps, drops and changes, on small made-up documents."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"en": "the and of river stone house window garden walk light small".split(),
         "de": "der und ein fluss stein haus fenster garten gehen licht klein".split()}


def prose(seed, lang="en", words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words))


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_stage_drops_only_texts_without_language(spark):
    texts = [prose(i, "de" if i % 2 else "en") for i in range(40)] + [None, "", "12 34 !?", prose(99, "de")]
    docs = table(spark, texts, ["de" if i % 2 else "en" for i in range(40)] + ["en", "en", "de", None])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows.keys() == {*range(40), 43}
    assert rows[43].lang == "de" and all(rows[i].text == texts[i] for i in rows)
    assert pipeline.keep_known_languages(spark, docs.where("doc_id < 0"), "").count() == 0


def test_near_duplicate_stage_keeps_the_smallest_id(spark):
    long = prose(1, words=600)
    texts = [prose(2), long, long.upper(), long + " end", prose(3), prose(2), None, ""]
    docs = table(spark, texts)
    kept = pipeline.keep_one_of_each_group(spark, docs.union(docs), "")
    assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6]


def test_personal_data_stage_replaces_it_and_counts_anew(spark):
    texts = [f"{prose(i, words=8)} write to anna.{i}@mail.example.com or +1 (212) 555-01{i:02} {prose(i + 50, words=5)}" for i in range(30)]
    docs = table(spark, [*texts, prose(90), None])
    rows = {r.doc_id: r for r in pipeline.hide_personal_data(spark, docs, "").collect()}
    assert len(rows) == 32 and rows[30].text == prose(90) and rows[31].text is None and rows[31].n_chars is None
    for i in range(30):
        assert "@" not in rows[i].text and "555" not in rows[i].text and "<email>" in rows[i].text and "<phone>" in rows[i].text
        assert rows[i].n_chars == len(rows[i].text)


def test_packing_stage_places_every_token_once(spark):
    docs = table(spark, [prose(i, words=40 * i) for i in range(30)] + [None, prose(7, words=9000)])
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == set(range(32))
    places = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= pipeline.CAPACITY
    assert len(places) <= -(-sum(r.length for r in rows) // pipeline.CAPACITY) + 1
