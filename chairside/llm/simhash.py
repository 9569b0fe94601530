"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a few bits of each other are found through deletion
variants. The 64 bits are cut into so few segments that at least one of them
differs by at most one bit. Each segment is indexed once per bit with that bit
left out, so such a pair shares a variant; an equality join finds it and the
bit distance is then verified.

Fingerprints that share a variant can be many where one text has many near
copies. They are not compared all with all: each is compared with one pivot per
variant, and what is still apart after that with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import map_frames, slices
from chairside.llm.components import components
from chairside.session import stage

HASH_SEED = 42

# Shingles hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over the text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set if more than half of the shingles' hashes have it. A shorter text is
    one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:].tolist()
    starts = [0] + (ends[:n - 1] + 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        shingles = [joined[a:b] for a, b in zip(starts[at:at + BLOCK], stops[at:at + BLOCK])]
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def segments(max_bits: int, pieces: int) -> list[list[int]]:
    """Bit numbers of every segment, when 64 bits are cut into ``pieces``.

    A segment joins as many pieces as are sure to differ by at most one bit
    together, for some choice of pieces, if all 64 bits differ by ``max_bits``.
    """
    def fewest_bits_against(joined: int) -> int:
        # Fewest differing bits with which every choice of pieces differs by two.
        twice = 2 * (pieces - joined + 1)
        return min(twice, pieces - joined + 2) if joined > 1 else twice

    joined = max((j for j in range(1, pieces) if fewest_bits_against(j) > max_bits), default=0)
    if not joined:
        raise ValueError(f"{pieces} pieces are too few for {max_bits} bits")
    bounds = [64 * i // pieces for i in range(pieces + 1)]
    return [[bit for piece in chosen for bit in range(bounds[piece], bounds[piece + 1])]
            for chosen in combinations(range(pieces), joined)]


def segments_for(max_bits: int, fingerprints: int) -> list[list[int]]:
    """The fewest segments that leave about 16 unrelated fingerprints per variant.

    Any choice finds every pair; more segments only make variants rarer.
    """
    for pieces in range(max_bits // 2 + 1, 64):
        found = segments(max_bits, pieces)
        if 16 << (len(found[0]) - 1) >= fingerprints:
            return found
    return found


def _variants(fingerprint_: Column, cut: list[list[int]]) -> Column:
    """One key per segment and bit: a hash of the segment without that bit.

    A key's lowest seven bits say which bit is left out, or 64 for a segment's first.
    """
    keys = []
    for number, bits in enumerate(cut):
        for left_out in bits:
            mask = int(np.uint64(sum(1 << b for b in bits if b != left_out)).astype(np.int64))
            key = F.xxhash64(F.lit(number), F.lit(left_out), fingerprint_.bitwiseAND(F.lit(mask)))
            keys.append(key.bitwiseAND(F.lit(~127)).bitwiseOR(
                F.lit(64 if left_out == bits[0] else left_out)))
    return F.array(*keys)


def variant_index(fingerprints: DataFrame, cut: list[list[int]]) -> DataFrame:
    """(fingerprint, key): every fingerprint under each of its variants.

    Spark estimates one row per fingerprint and not per variant, so joins are told not to broadcast it.
    """
    return fingerprints.select("fingerprint", F.explode(_variants(F.col("fingerprint"), cut)).alias("key")).hint("merge")


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def near_links(fingerprints: DataFrame, max_bits: int,
               cut: list[list[int]] | None = None) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``.

    Following the links reaches exactly what following every close pair would.
    """
    cut = cut or segments_for(max_bits, fingerprints.count())
    index = variant_index(fingerprints, cut)
    pivots = stage(index.groupBy("key").agg(F.min("fingerprint").alias("pivot"), F.count("*").alias("n"))
                   .filter("n > 1"), "pivots")
    # Two fingerprints that share a variant are settled here; only where more
    # do, the rest is compared below.
    near = _near("fingerprint", "pivot", max_bits)
    index, pivots = index.alias("i"), pivots.alias("p")
    shared = stage(index.join(pivots, (F.col("i.key") == F.col("p.key")) & (
        (near & (F.col("fingerprint") != F.col("pivot"))) | (F.col("n") > 2))).select(
            "i.key", "fingerprint", "pivot", "n"), "variants")
    first = stage(shared.filter(near & (F.col("fingerprint") != F.col("pivot")))
                  .select(F.col("fingerprint").alias("a"), F.col("pivot").alias("b")).distinct(), "near")

    # Compare what is still apart. Within a variant, members of the largest
    # group so far need no comparison with each other.
    reached = components(first)
    sizes = stage(reached.groupBy("b").agg(F.count("*").alias("size")), "sizes")
    groups = reached.join(sizes, "b").select(F.col("a").alias("fingerprint"), "b", "size")
    groups = groups.unionByName(sizes.select(F.col("b").alias("fingerprint"), "b", "size"))
    members = stage(shared.filter("n > 2").join(stage(groups, "groups"), "fingerprint", "left").select(
        "key", "fingerprint", F.coalesce("b", "fingerprint").alias("group"),
        F.coalesce("size", F.lit(0)).alias("size")), "members")
    # One number that orders groups by size, then id: ids span less than 2e19.
    order = F.expr("cast(size as decimal(16,0)) * 20000000000000000000BD + group")
    largest = stage(members.groupBy("key").agg(
        F.max(order).alias("largest"), F.min("group").alias("low"), F.max("group").alias("high"))
        .filter("low < high").select("key", "largest"), "largest")
    apart = members.join(largest, "key").filter(order != F.col("largest")).select(
        "key", F.col("fingerprint").alias("a"), F.col("group").alias("group_a"))
    # A pair shares many variants where a whole segment is equal; it counts
    # under the bit that differs, or else under the segment's first.
    counts_here = F.expr("(m.key & 64) != 0 or getbit(a ^ b, cast(m.key & 63 as int)) = 1")
    late = apart.alias("o").join(
        members.withColumnRenamed("fingerprint", "b").alias("m"),
        (F.col("o.key") == F.col("m.key")) & (F.col("group_a") != F.col("m.group"))
        & _near("a", "b", max_bits) & counts_here)
    return first.unionByName(late.select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint and its group of near copies.

    Returns doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable over links of at most ``max_bits`` differing
    bits. Null and empty texts have fingerprint 0 and link like any other.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.astype(np.int64)})

    hashes = stage(map_frames(
        docs.select("doc_id", "text"), hashed, "doc_id bigint, fingerprint bigint"), "fingerprints")
    # Copies meet here, so the rest works on distinct fingerprints.
    distinct = stage(hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    linked = components(near_links(distinct, max_bits)).select(F.col("a").alias("fingerprint"), "b")
    known = stage(distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("b", "fingerprint").alias("b")), "grouped")
    firsts = stage(known.groupBy("b").agg(F.min("first").alias("component_id")), "firsts")
    named = stage(known.join(firsts, "b").select("fingerprint", "component_id"), "named")
    return hashes.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
