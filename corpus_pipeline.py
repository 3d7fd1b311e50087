"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept and the
folder of tables. :func:`run` writes every stage's result as Parquet and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import language, packing, personal_data, simhash
from thermoflow.llm.jobs import WORD_BPE
from thermoflow.llm.tasks import tokenizer_spec
from thermoflow.session import job_folder
from thermoflow.sources.tables import read_table

CAPACITY = 4096


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with numbered column names, so that no column clashes with an operator's, and those names."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without identifiable language: null, empty or without a letter. A missing ``lang`` is filled in."""
    model = language.learn_languages(docs)
    plain, names = _apart(docs)
    known = language.label_languages(plain, model, list(names.values()), names["text"], spans=False)
    if model.languages:
        known = known.where(F.col("lang_pred") != language.UNKNOWN)
    else:  # nothing to learn from: only the letters count
        known = known.where(F.col(names["text"]).rlike(r"\p{L}"))
    labels = {"lang": F.coalesce(F.col(names["lang"]), F.nullif("lang_pred", F.lit(language.UNKNOWN)))}
    return known.select(*(labels.get(c, F.col(n)).alias(c) for c, n in names.items()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    plain, names = _apart(docs)
    kept = simhash.drop_near_duplicates(plain, names["doc_id"], names["text"], shingle_words=3, max_bits=3)
    return kept.toDF(*names)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders; ``n_chars`` follows the new text."""
    tagger = personal_data.learn_personal_data(docs)
    plain, names = _apart(docs)
    hidden = personal_data.find_personal_data(plain, tagger, list(names.values()), names["text"], redacted=True)
    length = F.when(F.col(names["n_chars"]).isNotNull(), F.char_length("redacted")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("redacted"), "n_chars": length}
    return hidden.select(*(changed.get(c, F.col(n)).alias(c) for c, n in names.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document, with its sequence and place in it."""
    return packing.pack_documents(docs, tokenizer_spec(WORD_BPE), CAPACITY)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, base = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
