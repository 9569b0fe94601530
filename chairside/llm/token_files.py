"""Token-id files: whole texts encoded, packed with Simple-8b, ordered by document id.

The files are Parquet, so Spark's committer makes retried and speculative tasks
safe on any store. Each row is one document: its id, its place in the file's id
stream, its token count, the packed words and the word offset of every block of
``BLOCK_IDS`` ids, from which a reader can decode any part of a long document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import simple8b
from chairside.llm.batches import map_frames, slices
from chairside.llm.word_encoder import word_encoder

# Ids per independently decodable block of a document.
BLOCK_IDS = 4096

SCHEMA = ("part int, doc_id bigint, start_in_part bigint, n_tokens bigint, "
          "words binary, block_offsets array<int>")


def _block_lengths(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all blocks of consecutive documents, and blocks per document."""
    blocks = -(-n_tokens // BLOCK_IDS)
    lengths = np.full(int(blocks.sum()), BLOCK_IDS, dtype=np.int64)
    filled = blocks > 0
    lengths[np.cumsum(blocks)[filled] - 1] = (n_tokens - (blocks - 1) * BLOCK_IDS)[filled]
    return lengths, blocks


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None) -> None:
    """Encode ``docs`` (doc_id, text) and write token files in ascending doc_id order.

    ``end_id`` is appended to every document when given. Null texts count as
    empty; rows that repeat a doc_id are all written, next to each other, and
    rows without a doc_id come first.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [x + end for x in encoder.encode(batch["text"])]
            n = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            lengths, blocks = _block_lengths(n)
            words, block_words = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"), lengths)
            to = np.concatenate([[0], np.cumsum(block_words)])
            last = np.concatenate([[0], np.cumsum(blocks)])
            packed = words.astype("<u8").tobytes()
            yield pd.DataFrame({
                "part": part, "doc_id": batch["doc_id"], "start_in_part": start + np.cumsum(n) - n,
                "n_tokens": n,
                "words": [packed[8 * to[a]:8 * to[b]] for a, b in zip(last, last[1:])],
                "block_offsets": [to[a:b] - to[a] for a, b in zip(last, last[1:])]})
            start += int(n.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text")
    map_frames(ordered, encode, SCHEMA).write.option("compression", "zstd").parquet(path)


def map_documents(files: DataFrame, fn: Callable[[bytes], dict], schema: str) -> DataFrame:
    """Decode every document and add what ``fn`` makes of its ids.

    ``fn`` takes the ids as little-endian unsigned 32-bit integers and returns
    the values of the columns that ``schema`` names.
    """
    keep = ["part", "doc_id", "start_in_part", "n_tokens"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            n = batch["n_tokens"].to_numpy()
            ids = simple8b.decode(np.frombuffer(b"".join(batch["words"]), "<u8"))
            ids = ids.astype("<u4").tobytes()
            to = np.concatenate([[0], np.cumsum(n)]) * 4
            made = pd.DataFrame([fn(ids[a:b]) for a, b in zip(to, to[1:])], index=batch.index)
            yield pd.concat([batch[keep], made], axis=1)

    return map_frames(
        files, decode, f"part int, doc_id bigint, start_in_part bigint, n_tokens bigint, {schema}")


def part_starts(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Ids before each file of the stream: one row per file."""
    totals = files.groupBy("part").agg(F.sum("n_tokens")).sort("part").collect()
    starts, before = [], 0
    for part, n in totals:
        starts.append((part, before))
        before += n
    return spark.createDataFrame(starts, "part int, part_start bigint")
