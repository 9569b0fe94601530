"""Near-duplicate documents by shared word shingles, found with an LSH forest.

Every document's shingle set gets a MinHash signature. Each order of the forest
sorts the sets by another stretch of it, so sets that share a long prefix there
are neighbours, and the more alike two sets are, the longer the prefix they
share. A region is what shares a prefix. How deep the search goes depends on the
region: where sets are dense, deep prefixes name each set's closest neighbour, which
is enough to link most copies. Only regions whose members are still apart after
that are searched at the shallow depth, and there every set is compared with
every group that it does not belong to. All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import send_few_texts
from chairside.llm.components import components
from chairside.llm.selection import MAX_SENT_IDS
from chairside.session import stage

# Orders of the forest, and the prefix lengths that make a shallow and a deep
# region. Sets alike to 85 % miss each other in all shallow regions once in 100,000.
ORDERS, SHALLOW, DEEP = 16, 4, 8

# Words hashed at once, beyond the text that reaches this number.
_WORDS = 1 << 18

# Bytes of shingle sets that one comparison of a region's members holds on each side.
BLOCK_BYTES = 4 << 20

# Distinct shingles counted at once when sets are compared.
_COLUMNS = 4_096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(0)
_FACTORS = _random.integers(0, 1 << 63, ORDERS * DEEP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIPS = _random.integers(0, 1 << 63, ORDERS * DEEP, dtype=np.uint64)


def shingle_set(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``shingle_words`` words.

    Fewer words make one shingle, no words none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    length = min(shingle_words, len(hashes))
    count = len(hashes) - length + 1
    shingles = np.full(count, length, np.uint64)
    for i in range(length):
        shingles = shingles * _MIX + hashes[i:i + count]
    return np.unique(shingles)


def prefixes(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each non-empty set's shallow and deep signature prefix in every order."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = []
    for order in range(ORDERS):
        prefix = np.full(len(sets), order, np.uint64)
        for at in range(DEEP):
            if at == SHALLOW:
                found.append(prefix)
            which = order * DEEP + at
            least = np.minimum.reduceat((joined ^ _FLIPS[which]) * _FACTORS[which], starts)
            prefix = prefix * _MIX + least
        found.append(prefix + np.uint64(1))
    keys = np.stack(found, 1).astype(np.int64)
    return keys[:, ::2], keys[:, 1::2]


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                    pa.array(values.ravel()))


def _describe(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    filled = [i for i, s in enumerate(sets) if len(s)]
    keys = np.zeros((2, len(sets), ORDERS), np.int64)
    if filled:
        keys[:, filled] = prefixes([sets[i] for i in filled])
    whole = [s.tobytes() for s in sets]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
         pa.array(map(xxhash.xxh3_128_digest, whole), pa.binary()), _lists(keys[0]), _lists(keys[1]),
         pa.array(whole, pa.binary())],
        ["doc_id", "n_shingles", "digest", "shallow", "deep", "shingles"])


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its shingle set, a digest of it and its prefixes.

    ASCII letters are lower-cased, and words end at ASCII white space.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, words = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                split = (text.as_py() or "").encode().lower().split()
                ids.append(doc_id)
                sets.append(shingle_set(split, shingle_words))
                words += len(split)
                if words > _WORDS:
                    yield _describe(ids, sets)
                    ids, sets, words = [], [], 0
            if ids:
                yield _describe(ids, sets)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest binary, shallow array<bigint>, "
                  "deep array<bigint>, shingles binary")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``."""
    sets = left + right
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # What only one set has is shared by none.
    shared = np.bincount(column, minlength=len(values)) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        present = np.zeros((len(sets), _COLUMNS), np.float32)
        present[row[a:b], column[a:b] - first] = 1
        total += (present[:len(left)] @ present[len(left):].T).astype(np.int64)
    return total


def _alike(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike to at least ``percent`` percent."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(_alike(shared, len(one), len(other), percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def of(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                           F.col("shingles").alias(f"set_{name}"))

    close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(close).select(
        "a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint")


def _compare_apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups that meet in a region.

    ``members`` holds (key, node, n_shingles, group, size), ``size`` being the
    group's. The members of a region's largest group need no comparison with
    each other, so all others are compared with all members. Regions with equal
    members are compared once. Large regions are dealt into blocks of bounded size.
    """
    # One number that orders groups by size, then id.
    order = F.struct("size", "group")
    regions = members.groupBy("key").agg(
        F.max(order).alias("largest"), F.min("group").alias("low"), F.max("group").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"), F.count("*").alias("count"))
    apart = regions.filter("low < high").dropDuplicates(["who", "count"]).select("key", "largest.group")
    apart = stage(apart.withColumnRenamed("group", "_largest"), "apart")
    asks = F.col("group") != F.col("_largest")
    dealt = stage(members.join(apart, "key").select("key", "node", "group", "n_shingles", asks.alias("asks")), "dealt")

    def blocks(n):
        return F.ceil(F.coalesce(F.sum(n), F.lit(0)) * 8 / BLOCK_BYTES)

    sizes = stage(dealt.groupBy("key").agg(blocks(F.when(F.col("asks"), F.col("n_shingles"))).alias("_rows"),
                                           blocks(F.col("n_shingles")).alias("_columns")), "region-blocks")
    place = F.xxhash64("node")
    both = dealt.join(sizes, "key")
    asking = both.filter("asks").select(
        "key", F.pmod(place, "_rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("_columns") - 1)).alias("column"),
        "node", "group", "asks")
    asked = both.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)).alias("row"), F.pmod(place, "_columns").alias("column"),
        "node", "group", F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        nodes, groups = table["node"].to_numpy(), table["group"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        links = np.zeros((0, 2), np.int64)
        if len(left) and len(right):
            sizes = np.array([len(s) for s in found])
            shared = overlaps([found[i] for i in left], [found[i] for i in right])
            a, b = np.nonzero(_alike(shared, sizes[left][:, None], sizes[right][None], percent)
                              & (groups[left][:, None] != groups[right][None]))
            # One link to each group is enough.
            _, first = np.unique(np.stack([left[a], groups[right[b]]], 1), axis=0, return_index=True)
            links = np.stack([nodes[left[a]], nodes[right[b]]], 1)[first]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return asking.unionByName(asked).join(sets.select("node", "shingles"), "node").groupBy(
        "key", "row", "column").applyInArrow(compare, "a bigint, b bigint")


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add to ``nodes`` the ``group`` that ``links`` put each node in: its smallest node."""
    reached = components(links).select(F.col("a").alias("node"), F.col("b").alias("group"))
    return nodes.join(reached, "node", "left").withColumn("group", F.coalesce("group", "node"))


def near_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id bigint, text): its group of near copies.

    Two documents are linked if their sets of distinct shingles have at least
    ``percent`` percent of their union in common. Returns doc_id, ``n_shingles``
    (0 for null texts and texts without words, which are linked with nothing),
    ``component_id`` (the smallest doc_id reachable over links, itself included)
    and ``kept`` (whether that is the row's own). Rows that repeat have equal
    results; of a row without doc_id that has no identified copy, ``component_id`` is null.
    """
    send_few_texts(docs.sparkSession)
    rows = stage(shingle_sets(docs, shingle_words).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    # Equal sets meet here; the rest works on distinct ones, named by one of their rows.
    distinct = stage(rows.filter("n_shingles > 0").groupBy("digest", "n_shingles", "shallow", "deep").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first")), "distinct-sets")
    index = distinct.select("node", "n_shingles", F.posexplode(F.concat("shallow", "deep")).alias("at", "key"))
    regions = stage(index.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("count"))
                    .filter("count > 1").drop("count"), "regions")
    shared = stage(index.join(regions, "key"), "shared-prefixes")

    involved = stage(shared.select(F.col("node").alias("row")).distinct(), "involved")
    small = involved.count() <= MAX_SENT_IDS
    sets = stage(rows.join(F.broadcast(involved) if small else involved, "row", "left_semi").select(
        F.col("row").alias("node"), "n_shingles", "shingles"), "involved-sets")

    # Each set's closest neighbour: the region head with which it shares most prefixes.
    closest = shared.filter("node != head").groupBy("node", "head").agg(F.count("*").alias("times")).groupBy(
        F.col("node").alias("a")).agg(F.max(F.struct("times", -F.col("head"))).alias("best"))
    links = stage(_confirm(closest.select("a", (-F.col("best")["col2"]).alias("b")), sets, percent), "close-links")
    nodes = stage(_grouped(involved.withColumnRenamed("row", "node"), links), "grouped")
    sizes = nodes.groupBy("group").agg(F.count("*").alias("size"))
    members = stage(shared.filter(F.col("at") < ORDERS).select("key", "node", "n_shingles").join(
        stage(nodes.join(sizes, "group"), "group-sizes"), "node"), "members")
    links = links.unionByName(stage(_compare_apart(members, sets, percent), "late-links"))

    known = stage(_grouped(distinct.select("node", "digest", "first"), links), "linked")
    firsts = stage(known.groupBy("group").agg(F.min("first").alias("component_id")), "firsts")
    named = stage(known.join(firsts, "group").select("digest", "component_id"), "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
