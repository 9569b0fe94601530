"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (roster, specialties, per-day calendars) are broadcast only
# when a count proves them below this many rows; otherwise the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark df for broadcast when a count shows at most ``limit`` rows.

    ``bound`` may name a DataFrame with at least as many rows as ``df`` (the
    table a projection or distinct was taken from); counting a stored table
    reads only file footers. A large side falls back to a shuffle join chosen
    by the planner (and adjusted at run time by AQE).
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= limit else df
