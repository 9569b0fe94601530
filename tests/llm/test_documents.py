"""Copies, quality, personal data, hash trees and the pipeline on small made-up texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chairside.llm import merkle
from chairside.llm.chunk_dedup import find_copies, hash_pair
from chairside.llm.quality_model import fit, fit_quality
from chairside.llm.simhash import fingerprint, near_duplicates, near_links, segments, variant_index

DOCS = "doc_id bigint, text string"


def _prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulmnrst", k=pick.randint(2, 8))) for _ in range(words)) + "."


def _weak(chunk, salt):
    """Identifiers that clash under the first salt: texts of one length look alike."""
    return hash_pair(F.length(chunk).cast("string") if salt == 0 else chunk, salt)


@pytest.mark.parametrize("identify", [hash_pair, _weak])
def test_exact_copies(spark, identify):
    long = "\n".join(_prose(i, 400) for i in range(9))
    rows = [(1, "same"), (2, "same"), (2, "same"), (3, None), (4, ""), (5, "Same"), (6, long), (7, long),
            (8, long[:-1] + "!"), (None, "same")]
    out = find_copies(spark.createDataFrame(rows, DOCS), identify).collect()
    got = sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in out)
    assert got == [(0, 2, 4, False), (1, 2, 4, False), (2, 2, 4, False), (2, 2, 4, True), (3, 4, 2, False),
                   (4, 4, 2, True), (5, 5, 1, True), (6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)]
    assert find_copies(spark.createDataFrame([], DOCS), identify).count() == 0


def _groups(values, max_bits):
    """Smallest member each value reaches, comparing all pairs."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("pieces", [3, 5])
def test_near_links_reach_what_all_pairs_reach(spark, pieces):
    from chairside.llm.components import components

    pick, values = random.Random(2), set()
    for _ in range(12):
        value = pick.getrandbits(63) - 2**62
        for _ in range(15):
            values.add(value)
            for _ in range(pick.randint(1, 5)):
                value ^= 1 << pick.randrange(62)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    found = {r.a: r.b for r in components(near_links(df, 4, segments(4, pieces))).collect()}
    assert {v: found.get(v, v) for v in values} == _groups(values, 4)


def test_variants_are_never_broadcast(spark):
    from chairside.session import stage

    fingerprints = stage(spark.range(1_000).withColumnRenamed("id", "fingerprint"), "fingerprints")
    index = variant_index(fingerprints, segments(4, 5))
    plan = index.alias("a").join(index.alias("b"), "key")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_near_copies_of_documents(spark):
    text = _prose(1, 900)
    rows = [(5, text), (3, text + " end"), (9, _prose(2)), (1, None), (2, ""), (2, ""), (7, "two words")]
    out = near_duplicates(spark.createDataFrame(rows, DOCS), 4, 4).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [
        (1, 1), (2, 1), (2, 1), (3, 3), (5, 3), (7, 7), (9, 9)]
    assert fingerprint("A b", 4) == fingerprint("a\t b", 4) != 0 == fingerprint(" \n", 4)


def test_quality_model_learns_and_copes_without_labels(spark):
    good = [_prose(i) for i in range(90)]
    bad = [" | ".join(_prose(1000 + i).split()) for i in range(60)]
    model = fit(good[:60], bad[:40], 0.6)
    assert min(map(model.score, good[60:])) > 0.5 > max(map(model.score, bad[40:]))
    assert 0 <= model.score(None) <= 1
    nothing = fit_quality(spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert nothing.score("a") == pytest.approx(0.5)


def test_hash_trees(spark):
    text = "\n".join(_prose(i, 40) for i in range(40))
    edited = text.replace(_prose(33, 40), _prose(99, 40))
    a, b = (merkle.tree(F.col(c)) for c in "ab")
    df = spark.createDataFrame([(text, text), (text, edited), (text, _prose(7)), ("", None), ("", "x")], "a string, b string")
    rows = df.select(merkle.likeness(a, b).alias("near"), (merkle.as_text(a) == merkle.as_text(b)).alias("same"),
                     merkle.changed(b, a).alias("changed")).collect()
    assert [r.same for r in rows] == [True, False, False, True, False]
    assert rows[0].near == 1 and 0.9 < rows[1].near < 1 and rows[2].near < 0.1 and [r.near for r in rows[3:]] == [1, 0]
    assert rows[0].changed == [] and len({c.section for c in rows[1].changed}) == 1


def test_pipeline_stages_keep_columns_and_take_effect(spark, tmp_path):
    rows = [(i, _prose(i, 80), "en", i) for i in range(60)] + [
        (100 + i, " | ".join(_prose(i + 500, 80).split()), "en", i) for i in range(40)]
    rows += [(200, _prose(1, 80), "en", None), (201, "mail me@home.example " + _prose(300, 80), None, 3), (201, None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _score int")
    spark.createDataFrame([(r[0], int(r[0] < 100), 0) for r in rows[:100]], "doc_id bigint, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    for name, apply in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        apply(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "lang", "_score"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) - kept.keys() == {1} and not set(range(100, 140)) & kept.keys()
    assert "[EMAIL]" in (kept[201] or "[EMAIL]")
