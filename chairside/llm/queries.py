"""Corpus jobs: each applies one operator to a whole stored table.

Every job takes (spark, data_dir) with the tables as ``<name>.parquet`` and
returns a row per document, or per piece of one. Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import shingle_forest
from chairside.llm.batches import map_frames, send_few_texts, slices
from chairside.llm.chunk_dedup import find_copies
from chairside.llm.packing import cut_documents, pack
from chairside.llm.piece_model import piece_tokenizer
from chairside.llm.quality_model import fit_quality, quality_scorer
from chairside.llm.ring_shards import assign_shards
from chairside.llm.simhash import near_duplicates
from chairside.llm.token_files import map_documents, part_starts, write_token_files
from chairside.llm.unigram_counts import unigram_counter
from chairside.llm.vectors import whole_vectors
from chairside.llm.whitening import whiten
from chairside.session import new_work_dir, stage

SHARDS = 24
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS, MAX_BITS = 4, 4


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    send_few_texts(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = stage(documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32")), "sizes")
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked."""
    return near_duplicates(documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)


def write_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files and describe what they hold."""
    path = new_work_dir(spark, "token-ids")
    write_token_files(documents(spark, data_dir), path,
                      tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    files = spark.read.parquet(path)
    read = map_documents(files, lambda ids: {"ids_crc32": zlib.crc32(ids)}, "ids_crc32 bigint")
    return read.join(F.broadcast(part_starts(spark, files)), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")


def count_unigram_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under the unigram model of a SentencePiece file."""
    path = model or tokenizer_file("piece_bpe_32k.model")

    def count(batches):
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "n_tokens": unigram_counter(path).count(batch["text"])})

    return map_frames(documents(spark, data_dir).select("doc_id", "text"), count, "doc_id bigint, n_tokens bigint")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents with equal texts and mark the one of each group that stays."""
    return find_copies(documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents; a third of the ids never serves for fitting."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    score = quality_scorer(fit_quality(docs, labels.filter(~held_out)))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                   end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents into sequences of fixed length."""
    pieces = cut_documents(documents(spark, data_dir), tokenizer or tokenizer_file("word_bpe_49k.json"),
                           end_id, SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def encode_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again.

    ``agrees`` says whether the SentencePiece library encodes each of its words
    alike, ``restored`` whether decoding gives the text back.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")

    def encode(batches):
        tokenizer = piece_tokenizer(path, compare=True)
        for batch in slices(batches):
            texts = batch["text"].fillna("")
            ids = tokenizer.encode(texts)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
                "ids_crc32": [zlib.crc32(x) for x in ids],
                "agrees": [tokenizer.agrees(t) for t in texts],
                "restored": [tokenizer.decode(x) == t for x, t in zip(ids, texts)]})

    return map_frames(
        documents(spark, data_dir).select("doc_id", "text"), encode,
        "doc_id bigint, n_tokens bigint, ids_crc32 bigint, agrees boolean, restored boolean")


def shingle_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 85 % of their three-word shingles."""
    return shingle_forest.near_duplicates(documents(spark, data_dir), 3, 85)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened positions of all stored embeddings on their four leading components."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), 256)
    return whiten(vectors, "vec_id", 4).withColumn("deviation", F.col("deviation").try_cast("bigint"))
