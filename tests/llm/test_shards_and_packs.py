"""Sharding and packing: every row placed once, within its bounds."""

from collections import Counter

import pytest

from chairside.llm.packing import PIECES, pack, plan_packs
from chairside.llm.ring_shards import CELLS, assign_shards, plan_ring


def _shards(plan):
    return {(cell, i): shard for cell, a, b, shard, _ in plan for i in range(a, b)}


def test_ring_is_balanced_and_moves_few_keys():
    cells = {c: 1 + c % 5 for c in range(0, CELLS, 3)}
    before, after = _shards(plan_ring(cells, 24)), _shards(plan_ring(cells, 25))
    sizes = Counter(before.values())
    assert sum(sizes.values()) == sum(cells.values()) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(before[k] != after[k] for k in before) / len(before) < 0.15


def test_shards_hold_every_row_once(spark):
    rows = [(i, i % 7) for i in range(500)] + [(3, 3)] * 40 + [(None, 1)] * 9
    df = spark.createDataFrame(rows, "id bigint, size int")
    out = assign_shards(df, "id", 8).collect()
    assert Counter((r.id, r.size) for r in out) == Counter(rows)
    by_shard = {s: sorted(r.slot for r in out if r.shard == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} <= {68, 69}
    assert assign_shards(df.limit(0), "id", 8).count() == 0


def test_shards_keep_columns_with_any_name(spark):
    df = spark.createDataFrame([(i, "kept", i, i, 1.5) for i in range(40)], "id bigint, _cell string, shard int, slot int, `a.b` double")
    out = assign_shards(df, "id", 4)
    assert out.columns == ["id", "_cell", "a.b", "shard", "slot"]
    assert {(r.id, r._cell, r["a.b"]) for r in out.collect()} == {(i, "kept", 1.5) for i in range(40)}
    assert {(r.shard, r.slot) for r in out.collect()} == {(s, i) for s in range(4) for i in range(10)}


@pytest.mark.parametrize("lengths", [[], [10] * 7, list(range(1, 11)) * 9, [1] * 95 + [6] * 20])
def test_packs_hold_every_piece_once(spark, lengths):
    rows = [(i, 0, n, 0, n) for i, n in enumerate(lengths)]
    out = pack(spark.createDataFrame(rows, PIECES), 10).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(lengths)))
    places = [(r.sequence_id, r.offset + k) for r in out for k in range(r.length)]
    assert len(places) == len(set(places)) and all(at < 10 for _, at in places)
    filled = Counter(s for s, _ in places)
    assert all((s, at) in set(places) for s in filled for at in range(filled[s]))


def test_pack_plan_does_not_grow_with_the_counts():
    few = plan_packs({n: 3 for n in range(1, 65)}, 64)
    many = plan_packs({n: 3_000_000 for n in range(1, 65)}, 64)
    assert len(few) == len(many)
