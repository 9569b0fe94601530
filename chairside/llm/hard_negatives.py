"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives.

Each vector is stored with a summary: its segments' means and deviations. For two
segments, the product of the means plus or minus that of the deviations bounds
their inner product. Rows whose bounds rule them out are dropped on few long
segments, then on many short ones, and only the others are scored exactly.

Anchors are searched for in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.vectors import matrix
from chairside.session import new_work_dir, stage

# Segments per vector, from coarse to fine.
LEVELS = (4, 16)

# Anchors that all tasks get at once (about 4 MB at 64 dimensions).
BLOCK_ANCHORS = 4_096

# Anchors whose bounds are held at once, beside the rows of a batch.
_TOGETHER = 128

_FOUND = "anchor int, window int, score bigint, id bigint"


def summarise(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row of ``x``: each segment's mean, then each segment's deviation.

    Both are times the square root of the segment's length, so that sums of
    their products bound inner products.
    """
    starts = np.unique(np.arange(segments) * x.shape[1] // segments)
    lengths = np.diff(np.append(starts, x.shape[1]))
    means = np.add.reduceat(x.astype(float), starts, axis=1) / lengths
    apart = x - np.repeat(means, lengths, axis=1)
    return np.concatenate([means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))], 1)


def bounds(summaries: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of rows and anchors, from their summaries."""
    half = summaries.shape[1] // 2
    middle = summaries[:, :half] @ anchors[:, :half].T
    # Rounding must not rule out a row.
    spread = (summaries[:, half:] @ anchors[:, half:].T) * (1 + 1e-9) + np.abs(middle) * 1e-9 + 0.01
    return middle - spread, middle + spread


def with_summaries(vectors: DataFrame) -> DataFrame:
    """Add ``level0``, ``level1``, ... with the summaries of ``vectors`` (id, label, x)."""
    levels = [f"level{i}" for i in range(len(LEVELS))]

    def add(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            if x.size:
                made = [summarise(x, s) for s in LEVELS]
                yield pa.RecordBatch.from_arrays(
                    batch.columns + [pa.ListArray.from_arrays(
                        pa.array(np.arange(len(m) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel())) for m in made],
                    batch.schema.names + levels)

    return vectors.select("id", "label", "x").mapInArrow(
        add, "id bigint, label int, x array<bigint>, " + ", ".join(f"{c} array<double>" for c in levels))


class Search:
    """Finds, for windows of scores around anchors, the ``count`` best rows in each.

    Window i asks for rows whose score with anchor ``of[i]`` is from ``low[i]``
    to ``high[i]``, of the anchor's own label if ``same_label``, else of others.
    Rows with the anchor's id are never found. Higher scores are better, then
    smaller ids.
    """

    def __init__(self, anchors: pa.Table, of, low, high, same_label: bool, count: int):
        anchors = anchors.combine_chunks()
        self._ids, self._labels = (anchors[c].to_numpy() for c in ("id", "label"))
        self._x = matrix(anchors["x"].combine_chunks())
        self._levels = [matrix(anchors[f"level{i}"].combine_chunks()) for i in range(len(LEVELS))]
        self._low, self._high = np.asarray(low), np.asarray(high)
        self._windows = [[] for _ in self._ids]
        for window, anchor in enumerate(of):
            self._windows[anchor].append(window)
        self._same, self._count = same_label, count

    def _scores(self, x: np.ndarray, anchor: int) -> np.ndarray:
        most = int(np.abs(x).max(initial=0)) * int(np.abs(self._x[anchor]).max(initial=0)) * x.shape[1]
        if most < 1 << 53:  # exact in doubles, which are faster
            return (x.astype(float) @ self._x[anchor].astype(float)).astype(np.int64)
        return x @ self._x[anchor]

    def run(self, batches):
        """Search the batches of a task (id, label, x, levels) and give what each window found."""
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(self._low)
        least = self._low.copy()  # scores below no longer count
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            x, levels = matrix(batch.column("x")), [matrix(batch.column(f"level{i}")) for i in range(len(LEVELS))]
            for first in range(0, len(self._ids), _TOGETHER):
                coarse = bounds(levels[0], self._levels[0][first:first + _TOGETHER])
                for anchor in range(first, min(first + _TOGETHER, len(self._ids))):
                    windows = self._windows[anchor]
                    if windows:
                        near = tuple(side[:, anchor - first] for side in coarse)
                        self._one(anchor, windows, ids, labels, x, levels, near, found, least)
        sizes = [len(scores) for scores, _ in found]
        of = np.repeat(np.arange(len(found)), sizes)
        anchor_of = np.zeros(len(found), np.int64)
        for anchor, windows in enumerate(self._windows):
            anchor_of[windows] = anchor
        scores, rows = (np.concatenate([f[i] for f in found] or [none]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor_of[of], pa.int32()), pa.array(of, pa.int32()), pa.array(scores), pa.array(rows)],
            ["anchor", "window", "score", "id"])

    def _one(self, anchor, windows, ids, labels, x, levels, near, found, least) -> None:
        """Add what one batch has for one anchor."""
        low, high = least[windows].min(), self._high[windows].max()
        rows = np.flatnonzero(((labels == self._labels[anchor]) == self._same) & (ids != self._ids[anchor])
                              & (near[1] >= low) & (near[0] <= high))
        for summaries, of_anchors in zip(levels[1:], self._levels[1:]):
            lower, upper = (side[:, 0] for side in bounds(summaries[rows], of_anchors[anchor:anchor + 1]))
            if self._same and len(rows) > self._count:
                # So many rows are sure to score this much.
                low = max(low, np.partition(lower, -self._count)[-self._count])
            rows = rows[(upper >= low) & (lower <= high)]
        scores = self._scores(x[rows], anchor)
        order = np.lexsort((ids[rows], -scores))
        scores, rows = scores[order], ids[rows][order]
        for window in windows:
            start = np.searchsorted(-scores, -self._high[window])
            stop = min(start + self._count, np.searchsorted(-scores, -least[window], side="right"))
            if stop <= start:
                continue
            both = [np.concatenate(pair) for pair in zip(found[window], (scores[start:stop], rows[start:stop]))]
            best = np.lexsort((both[1], -both[0]))[:self._count]
            found[window] = both[0][best], both[1][best]
            if len(best) == self._count:
                least[window] = found[window][0][-1]


def _search(rows: DataFrame, search: Search, count: int) -> DataFrame:
    """What ``search`` finds in all rows: (anchor, window, score, id, rank)."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search.run, _FOUND).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int, negatives: int,
                        least_percent: int, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of each anchor and positive among ``vectors`` (id bigint, label int, x array<bigint>).

    A row's score is its inner product with the anchor, which must fit a long. An
    anchor's positives are its best ``positives`` other rows of the same label.
    Negatives are the best ``negatives`` rows of other labels that score at most
    as much as the positive and at least ``least_percent`` percent of it. Ties
    go to the smaller id. Rows with a null id or label take no part; copies of an
    anchor count as one anchor, and rows with its id are neither positive nor
    negative for it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    rows = stage(with_summaries(vectors.filter("id is not null and label is not null")), "summaries")
    anchors = stage(rows.filter(is_anchor).distinct(), "anchors")
    blocks = max(1, ceil(anchors.count() / block_anchors))
    path = new_work_dir(rows.sparkSession, "hard-negatives")
    for block in range(blocks):
        chosen = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        _mine_block(rows, chosen, positives, negatives, least_percent).write.parquet(f"{path}/block={block}")
    return rows.sparkSession.read.parquet(path).drop("block")


def _mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Both searches for one block of anchors; only their positives reach the driver."""
    every = np.arange(len(anchors))
    top = np.iinfo(np.int64).max
    near = Search(anchors, every, np.full(len(every), -top), np.full(len(every), top), True, positives)
    known = _search(rows, near, positives).select("anchor", "id", "score").toArrow().to_pandas()
    known = known.sort_values(["anchor", "score", "id"], ascending=[True, False, True])
    least = -(-least_percent * known["score"] // 100)
    search = Search(anchors, known["anchor"], least.to_numpy(), known["score"].to_numpy(), False, negatives)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "window": pa.array(np.arange(len(known)), pa.int32()),
        "anchor_id": anchors["id"].to_numpy()[known["anchor"]],
        "positive_id": known["id"].to_numpy(), "positive_score": known["score"].to_numpy()}))
    return _search(rows, search, negatives).join(F.broadcast(pairs), "window").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
