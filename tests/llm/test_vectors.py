"""Whitening and hard negatives on small made-up vectors, against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairside.llm import exact_spectrum as exact
from chairside.llm.hard_negatives import LEVELS, bounds, mine_hard_negatives, summarise
from chairside.llm.vectors import whole_vectors
from chairside.llm.whitening import fit_whitening, whiten

STORED = "vec_id bigint, embedding array<float>"


def test_whole_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (None, [1.0]), (7, [])]
    got = {(r.vec_id, *r.x) for r in whole_vectors(spark.createDataFrame(rows, STORED), 256).collect()}
    assert got == {(1, 128, -1), (None, 256, 0), (7, 0, 0)}


@pytest.mark.parametrize("size, most", [(1, 9), (7, 40), (12, 10 ** 12)])
def test_spectrum_of_integer_matrices(spark, size, most):
    pick = np.random.default_rng(size)
    half = pick.integers(-most, most, (size, size - size // 4)).astype(object)
    half[-1] = half[0]  # so some eigenvalues are zero
    matrix = half @ half.T
    polynomial = exact.characteristic_polynomial(spark, matrix)
    # A matrix solves its own characteristic equation.
    value, power = np.zeros((size, size), object), np.eye(size, dtype=int).astype(object)
    for c in polynomial:
        value, power = value + c * power, power @ matrix
    assert polynomial[-1] == 1 and not value.any()
    roots = exact.largest_roots(polynomial, 4)
    values = np.array([r / 2 ** exact.ROOT_BITS for r in roots])
    assert np.allclose(values, np.linalg.eigvalsh(matrix.astype(float))[::-1][:len(roots)], rtol=1e-9)
    vectors = exact.eigenvectors(matrix, roots)
    assert np.allclose(vectors @ matrix.astype(float), vectors * values[:, None], atol=1e-12 * values[0])


def test_repeated_eigenvalues():
    # (t - 2)^2 (t - 5)
    roots = exact.largest_roots([-20, 24, -9, 1], 5)
    assert [r / 2 ** exact.ROOT_BITS for r in roots] == [5, 2, 2]
    vectors = exact.eigenvectors(np.diag([2, 5, 2]).astype(object), roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(np.abs(vectors[0]), [0, 1, 0])


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x array<bigint>")


def test_whitening_agrees_with_numpy(spark):
    pick = np.random.default_rng(1)
    x = pick.integers(-90, 90, (60, 5)) * [5, 4, 3, 2, 1]
    rows = [(2 ** 60 + i, v.tolist()) for i, v in enumerate(x)]
    # Copies are whitened but count once for the fit; an id may be missing.
    rows += [(None, x[0].tolist())] * 3
    white = whiten(_vectors(spark, rows), "id", 3)
    out = white.filter("id is not null").toPandas()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = out.sort_values(["id", "component"])
    assert got["id"].tolist()[::3] == [2 ** 60 + i for i in range(60)]
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 3)), np.abs(want))
    assert np.allclose(got["explained"][:3], (values / values.sum())[::-1][:3])
    assert out["n"].unique() == [60] and white.count() == 63 * 3 and out["identity_error"].max() < 1e-12
    assert got["deviation"].astype(int).tolist()[::3] == ((60 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_whitening_without_spread(spark):
    assert whiten(_vectors(spark, []), "id", 4).count() == 0
    assert whiten(_vectors(spark, [(1, [3, 4]), (2, [3, 4])]), "id", 4).count() == 0
    assert whiten(_vectors(spark, [(1, []), (2, [])]), "id", 4).count() == 0
    flat = whiten(_vectors(spark, [(i, [i, 2 * i, 7]) for i in range(9)]), "id", 4)
    assert flat.count() == 9 and flat.first().explained == pytest.approx(1)
    # Sums far beyond a long stay exact.
    large = fit_whitening(_vectors(spark, [(1, [2 ** 62, 0]), (2, [-2 ** 62, 0]), (3, [0, 1])]), 4)
    assert np.allclose(np.abs(large.components), np.eye(2)) and large.identity_error < 1e-9


def test_summaries_bound_inner_products():
    pick = np.random.default_rng(2)
    x, anchors = pick.integers(-99, 99, (50, 21)), pick.integers(-99, 99, (9, 21))
    for segments in (*LEVELS, 1, 40):
        low, high = bounds(summarise(x, segments), summarise(anchors, segments))
        assert (low <= x @ anchors.T).all() and (high >= x @ anchors.T).all()


def _mined(rows, positives, negatives, percent):
    """By comparing every anchor with every row."""
    found = set()
    for anchor, label, x in {r for r in rows if r[0] is not None and r[1] is not None and r[0] % 10 == 0}:
        others = sorted((-int(np.dot(x, r[2])), r[0], r[1]) for r in rows
                        if None not in r[:2] and r[0] != anchor)
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            near = [o for o in others if o[2] != label and -percent * score <= -100 * o[0] <= -100 * score]
            found |= {(anchor, positive, rank, n[1], -score, -n[0]) for rank, n in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [3, 4096])
def test_hard_negatives_agree_with_comparing_all(spark, block):
    pick = np.random.default_rng(3)
    centre = pick.integers(0, 9, 18)
    rows = [(i, int(pick.integers(3)), tuple(map(int, centre + pick.integers(-3, 3, 18)))) for i in range(200)]
    rows += [(None, 1, rows[0][2]), (201, None, rows[0][2]), (300, 5, rows[1][2]), (301, 1, (0,) * 18)]
    rows += [rows[0]] * 2 + [(302, 0, rows[10][2]), (303, 1, rows[10][2])]
    vectors = spark.createDataFrame(rows, "id bigint, label int, x array<bigint>").repartition(5)
    got = mine_hard_negatives(vectors, F.col("id") % 10 == 0, 3, 4, 80, block).collect()
    want = _mined(rows, 3, 4, 80)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 200


def test_no_hard_negatives(spark):
    empty = spark.createDataFrame([], "id bigint, label int, x array<bigint>")
    assert mine_hard_negatives(empty, F.col("id") == 1, 5, 5, 80).count() == 0
    alone = spark.createDataFrame([(1, 1, [1]), (2, 2, [1])], empty.schema)
    assert mine_hard_negatives(alone, F.col("id") == 1, 5, 5, 80).count() == 0
