"""Near copies by shared shingles on small made-up texts, against comparing all pairs."""

import random

import pytest

from chairside.llm import shingle_forest
from chairside.llm.shingle_forest import near_duplicates

DOCS = "doc_id bigint, text string"


def _shingles(text, words):
    split = (text or "").encode().lower().split()
    return {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()


def _groups(rows, words, percent):
    """(doc_id, set size, smallest id reachable) of each row, comparing all pairs."""
    sets = [_shingles(text, words) for _, text in rows]
    group = [doc_id for doc_id, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and group[j] < group[i] and 100 * len(a & b) >= percent * len(a | b):
                    group[i], changed = group[j], True
    return sorted((doc_id, len(s), g) for (doc_id, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [1_000, shingle_forest.BLOCK_BYTES])
def test_groups_agree_with_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_forest, "BLOCK_BYTES", block)
    pick = random.Random(4)
    rows = []
    for _ in range(6):
        # Chains of edits, so that many pairs lie on either side of the threshold.
        words = ["w%d" % pick.randrange(10 ** 6) for _ in range(80)]
        for _ in range(20):
            edited = list(words)
            for _ in range(pick.randrange(5)):
                edited[pick.randrange(80)] = "e%d" % pick.randrange(10 ** 6)
            rows.append((len(rows), " ".join(edited)))
            if pick.random() < 0.3:
                words = edited
    pick.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_texts(spark):
    long = " ".join(f"word{i % 70000}" for i in range(300_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (5, "ONE"), (6, "one two"), (7, "one  two\n"),
            (8, "one\u00a0two"), (9, long), (10, long + " end"), (None, "one"), (None, "lonely"), (2 ** 60 + 1, "Ärger"),
            (2 ** 60 + 3, "ärger")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS + ", shingles string, row int")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()
                 if r.component_id is not None)
    assert got == [(0, 1, 4, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True),
                   (5, 1, 4, False), (5, 1, 4, False), (6, 1, 6, True), (7, 1, 6, False), (8, 1, 8, True),
                   (9, 70000, 9, True), (10, 70001, 9, False), (2 ** 60 + 1, 1, 2 ** 60 + 1, True),
                   (2 ** 60 + 3, 1, 2 ** 60 + 3, True)]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS), 3, 85).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(1, None)], DOCS), 3, 85).collect()] == [(1, 0, 1, True)]
