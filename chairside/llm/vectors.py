"""Stored embedding vectors as whole numbers, for results that must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(embeddings: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Replace ``column`` by ``x``, each entry c becoming floor(scale * c) as a long.

    Rows whose vector is null or has a null or non-finite entry are left out.
    Vectors shorter than the longest are filled up with zeros, so all of ``x``
    have one length.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    kept = embeddings.filter(F.col(column).isNotNull() & finite)
    x = F.transform(column, lambda c: F.floor(F.lit(scale) * c.cast("double")))
    shortest, longest = kept.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if shortest != longest:
        x = F.concat(x, F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size(column)))
    return kept.withColumn("x", x).select(*[c for c in embeddings.columns if c not in (column, "x")], "x")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))
