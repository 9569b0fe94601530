"""Numbers rows within groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... within each value of ``group``, each number once.

    Rows are dealt into as many hashed buckets per group as there are shuffle
    partitions, numbered there, and shifted by the sizes of the group's earlier
    buckets. The order is by bucket, then by ``order``; rows equal in all of
    ``order`` are numbered in any order. ``df`` is read twice, so pass a stored
    table.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket",
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = dealt.withColumn("_number", F.row_number().over(within) - 1)
    return numbered.join(starts, [group, "_bucket"]).select(
        *df.columns, (F.col("_before") + F.col("_number")).alias(name))
