"""Assigns keys to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring; a key belongs to the
next point clockwise from its hash. A shard takes no more than its bound; keys
beyond it continue clockwise to the next points. So balance is guaranteed, and
another number of shards moves few keys beyond those that must move.

Only counts per ring cell reach the driver: the ring has a fixed number of
cells, whatever the number of keys.
"""

from __future__ import annotations

from collections import deque

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.ranks import number_within

CELLS = 1 << 14
POINTS_PER_SHARD = 256


def _points(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every point in ring order; a cell's first point owns it."""
    owners: dict[int, int] = {}
    for shard in range(shards):
        for i in range(points):
            owners.setdefault(xxhash.xxh64_intdigest(f"{shard}/{i}") % CELLS, shard)
    return sorted(owners.items())


def plan_ring(cell_rows: dict[int, int], shards: int, slack: float = 0.0,
              points: int = POINTS_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's keys go: (cell, first key, end key, shard, first slot).

    With no slack the bounds add up to the number of keys, so shard sizes are
    at most one apart; with slack a shard takes up to (1 + slack) times its
    share and fewer keys overflow.
    """
    ring = _points(shards, points)
    total = sum(cell_rows.values())
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) for s in range(shards)]
    filled = [0] * shards
    # Keys wait at a point: those of the cells after the previous point, up to its own.
    waiting: list[deque] = [deque() for _ in ring]
    at = 0
    for cell in sorted(cell_rows):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        waiting[at % len(ring)].append((cell, 0, cell_rows[cell]))
    placed = []
    while any(waiting):
        overflow: list[deque] = [deque() for _ in ring]
        for i, (_, shard) in enumerate(ring):
            for cell, first, end in waiting[i]:
                taken = min(end - first, room[shard] - filled[shard])
                if taken:
                    placed.append((cell, first, first + taken, shard, filled[shard]))
                    filled[shard] += taken
                if first + taken < end:
                    overflow[(i + 1) % len(ring)].append((cell, first + taken, end))
        waiting = overflow
    return placed


def assign_shards(df: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (its place there, gapless from 0).

    ``df`` is read twice, so pass a stored table. Null keys share one place on
    the ring and overflow from there; repeated rows are placed one by one.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    # In a field of their own, the input's columns clash with none of those below.
    on_ring = df.select(F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int").alias("_cell"),
                        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))
    counts = {r["_cell"]: r["count"] for r in on_ring.groupBy("_cell").count().collect()}
    plan = df.sparkSession.createDataFrame(
        plan_ring(counts, shards, slack),
        "_cell int, _first bigint, _end bigint, shard int, _slot bigint")
    numbered = number_within(on_ring, "_cell", ["_row"], "_number")
    # The plan has a row per cell and a few more where a shard became full.
    here = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    kept = [F.col(f"_row.`{c}`").alias(c) for c in df.columns if c not in ("shard", "slot")]
    return numbered.join(F.broadcast(plan), "_cell").filter(here).select(
        *kept, "shard", (F.col("_slot") + F.col("_number") - F.col("_first")).alias("slot"))
