"""Packs tokenized documents into fixed-length training sequences.

Shortest pack first over the length histogram: lengths are placed longest
first, each into the emptiest packs that have room. Packs with equal content
are handled together as a range of sequence numbers, so the plan's size depends
on the sequence length and not on the number of documents. Every piece then
finds its place through its length and its rank among pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import map_frames, slices
from chairside.llm.ranks import number_within
from chairside.llm.word_encoder import word_encoder
from chairside.session import stage

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def plan_packs(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row says: pieces of ``length`` numbered from ``rank``, as many as
    ``count``, go to the sequences from ``sequence`` on, each at ``offset``.
    """
    placed, sequences = [], 0
    packs: list[tuple[int, int, int]] = []  # (filled, first sequence, how many), emptiest first
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, first, many = heapq.heappop(packs)
            else:
                filled, first, many = 0, sequences, left
                sequences += left
            used = min(left, many)
            placed.append((length, rank, used, first, filled))
            if used < many:
                heapq.heappush(packs, (filled, first + used, many - used))
            if filled + length < capacity:
                heapq.heappush(packs, (filled + length, first, used))
            rank, left = rank + used, left - used
    return pd.DataFrame(placed, columns=["length", "rank", "count", "sequence", "offset"],
                        dtype="int64")


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    With ``keep_ids`` the pieces carry their ids as little-endian unsigned
    32-bit integers.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                + ((piece,) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=names)

    schema = PIECES + (", ids binary" if keep_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return map_frames(docs.select("doc_id", "text"), cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece (doc_id, start, length, ...) its ``sequence_id`` and ``offset``.

    Lengths are 1 to ``capacity``. Sequences are numbered from 0 and filled
    from offset 0 without gaps. Rows that repeat are packed like any other.
    """
    pieces = stage(pieces, "pieces")
    # At most one row per length reaches the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packs(histogram, capacity).sort_values(["length", "rank"])
    shift = max(histogram.values(), default=0) + 1
    keys = (plan["length"] * shift + plan["rank"]).to_numpy()
    rank, sequence, offset = (plan[c].to_numpy() for c in ("rank", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            at = np.searchsorted(keys, batch["length"] * shift + batch["_rank"], side="right") - 1
            yield batch.drop(columns="_rank").assign(
                sequence_id=sequence[at] + batch["_rank"] - rank[at], offset=offset[at])

    ranked = number_within(pieces, "length", ["doc_id", "start"], "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_frames(ranked, place, schema + ", sequence_id bigint, offset bigint")


def padding_share(packed: DataFrame, capacity: int) -> DataFrame:
    """One row: sequences, ids, and the share of places that hold padding."""
    return packed.agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("ids")
    ).withColumn("padding", 1 - F.col("ids") / (F.col("sequences") * capacity))
