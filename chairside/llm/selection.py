"""Keeps documents by a decision that was made elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.session import stage

# Ids are sent to all tasks up to this number (16 MB); more are joined by shuffling.
MAX_SENT_IDS = 1_000_000


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; null ids stay."""
    dropped = stage(dropped.select("doc_id").distinct(), "dropped")
    small = dropped.count() <= MAX_SENT_IDS
    return docs.join(F.broadcast(dropped) if small else dropped, "doc_id", "left_anti").select(docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with rows that repeat a doc_id and text reduced to one."""
    repeated = stage(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)
