"""Eigenvalues and eigenvectors of a symmetric integer matrix, to any precision.

The characteristic polynomial is found exactly: modulo many primes by reduction
to Hessenberg form, then by the Chinese remainder theorem. As all its roots are
real, the sign changes of its coefficients count them, which isolates each root
without error. Inverse iteration then gives the null space of the matrix minus
the root. The matrix has a row per dimension of the data, whatever their number.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import log2, prod

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Bits after the point of an eigenvalue, and decimal digits for its eigenvector.
ROOT_BITS = 192
DIGITS = 100


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide it for all n below 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power in (1, n - 1):
            continue
        if not any((power := power * power % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found, candidate = [], 2 ** 31 - 1
    while sum(map(log2, found)) <= bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(t - matrix) modulo the prime ``p`` < 2**31, constant term first."""
    a = (matrix % p).astype(np.int64)
    d = len(a)
    for k in range(d - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(1)) % p
    # Row k holds the polynomial of the leading k rows and columns.
    found = np.zeros((d + 1, d + 1), np.int64)
    found[0, 0] = 1
    for k in range(d):
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * path % p
            path = path * int(a[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(t - matrix), constant term first, for eigenvalues of at least 0.

    Spark's tasks share the primes.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds that of (t + trace / d) ** d, hence its sum.
    primes = _primes(d * log2(1 + trace / d) + 2)

    def reduce(batches):
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "residues": [polynomial_modulo(matrix, p) for p in batch["p"].tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks).mapInPandas(
        reduce, "p bigint, residues array<bigint>").collect()
    whole = prod(primes)
    shares = [(whole // r.p) * pow(whole // r.p, -1, r.p) for r in rows]
    sums = [sum(r.residues[i] * share for r, share in zip(rows, shares)) % whole for i in range(d + 1)]
    return [c - whole if 2 * c > whole else c for c in sums]


def _roots_above(coefficients: list[int], t: int) -> int:
    """How many roots exceed ``t``, counting repeats; all roots are real.

    These are the sign changes in the polynomial shifted by t.
    """
    shifted = list(coefficients)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += t * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The ``count`` largest positive roots, falling, each times 2**bits and rounded up.

    Repeated roots appear as often as they occur. All roots must be real and
    at least 0. There may be fewer positive ones.
    """
    d = len(coefficients) - 1
    count = min(count, _roots_above(coefficients, 0))
    scaled = [c << bits * (d - i) for i, c in enumerate(coefficients)]

    def value(t: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * t + c
        return total

    roots = []
    for wanted in range(1, count + 1):
        low, above_low = 0, d
        high, above_high = -scaled[d - 1], 0  # the sum of all roots
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # One root is left: the sign tells on which side of it the middle lies.
                at = value(middle)
                above = above_high if at == 0 or (at > 0) == (above_high % 2 == 0) else above_low
            else:
                above = _roots_above(scaled, middle)
            if above >= wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots


def _solver(matrix: np.ndarray):
    """Factorise a matrix of decimals once; the result solves for any right-hand side."""
    a, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(a)):
        pivot = k + max(range(len(a) - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if not a[k, k]:
            a[k, k] = Decimal(10) ** -DIGITS
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] = a[k + 1:, k + 1:] - np.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        y = b[order]
        for k in range(len(a)):
            y[k + 1:] = y[k + 1:] - a[k + 1:, k] * y[k]
        for k in reversed(range(len(a))):
            y[k] = y[k] / a[k, k]
            y[:k] = y[:k] - a[:k, k] * y[k]
        return y

    return solve


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit eigenvector (row) for each of ``roots``, from ``largest_roots``; all are orthogonal."""
    d, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        for number, root in enumerate(roots):
            shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
            shifted[np.diag_indices(d)] -= Decimal(root) / Decimal(2 ** bits)
            solve = _solver(shifted)
            vector = np.array([Decimal(1 + (i + 1) ** (number + 2) % 97) for i in range(d)], object)
            for _ in range(3):
                vector = solve(vector)
                vector = vector / max(map(abs, vector))
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector * max(vector, key=abs).copy_sign(1) / max(vector, key=abs))
    return np.array(found, float).reshape(-1, d)
