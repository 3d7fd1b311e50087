"""Named jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import (
    byte_pairs, chat, filter_audit, language, licenses, neighbours, order_minhash, packing, personal_data, simhash,
    token_archive, toxicity, vector_codes,
)
from thermoflow.llm.tasks import tokenizer_spec
from thermoflow.session import job_folder
from thermoflow.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of at most 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_spec(WORD_BPE), capacity=4096, end_id=1, ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token archive and list what reading it back gives."""
    path = job_folder(spark, "token_archive")
    token_archive.write_archive(read_table(spark, folder, "documents"), path, tokenizer_spec(BYTE_BPE), end_id=2)
    return token_archive.read_archive(spark, path, digests=True)


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of the longest logged conversations, formatted for training."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    documents = read_table(spark, folder, "documents")
    return personal_data.find_personal_data(documents, personal_data.learn_personal_data(documents), ["doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_spec(BYTE_BPE), digests=True)


def is_held_out() -> F.Column:
    """Whether a document is kept from training: a quarter of all, chosen by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a model that has not seen the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    model = language.learn_languages(documents.where(~F.coalesce(is_held_out(), F.lit(False))))
    labelled = language.label_languages(documents, model, ["doc_id"], spans=False)
    return labelled.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence wording that each document holds."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), ["doc_id"])


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how like they are."""
    return order_minhash.fingerprint_with_edits(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, step by step in each of their 120 orders."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.audit_filters(filter_audit.failure_counts(documents, labels))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codebook numbers, with what that loses."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, scored by a model that has not seen the labels of the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~F.coalesce(is_held_out(), F.lit(False)))
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels), ["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
