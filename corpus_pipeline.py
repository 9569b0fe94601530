"""Prepares the stored documents for training, from filtering to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return the columns of ``docs``; every stage works on what the one before
it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import queries
from chairside.llm.batches import send_few_texts
from chairside.llm.chunk_dedup import find_copies
from chairside.llm.packing import cut_documents, pack
from chairside.llm.personal_data import fit_span_model, redactor
from chairside.llm.quality_model import fit_quality, quality_scorer
from chairside.llm.selection import one_row_per_id, without_documents
from chairside.llm.simhash import near_duplicates
from chairside.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    send_few_texts(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = quality_scorer(fit_quality(docs, labels))
    return docs.filter(score("text") >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts: the one with the largest doc_id."""
    copies = stage(find_copies(docs), "copies")
    return one_row_per_id(without_documents(docs, copies.filter("doc_id != keep_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest doc_id."""
    send_few_texts(spark)
    groups = near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return without_documents(docs, groups.filter("doc_id != component_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    send_few_texts(spark)
    redacted = docs.withColumn("text", redactor(fit_span_model(docs))("text"))
    if "n_chars" not in docs.columns:
        return redacted
    kind = docs.schema["n_chars"].dataType
    return redacted.withColumn("n_chars", F.char_length("text").cast(kind)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    send_few_texts(spark)
    pieces = cut_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), 1, queries.SEQUENCE_TOKENS)
    return pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the stored documents."""
    docs = queries.documents(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
