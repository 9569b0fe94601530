"""Exact deduplication through content-defined chunks.

A text is cut where its own content says so, and each chunk gets an identifier
that is verified to stand for one content only. A document is then the ordered
list of its chunk identifiers (its recipe), and equal recipes mean equal texts.
Texts move between machines once, as distinct chunks; everything after that
works on recipes. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.session import stage

# A chunk ends after the first sentence or line end past 1,024 characters, or
# at 4,096 characters where there is none.
CHUNK = r"(?s).{1024,4096}?[.!?;\n]|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text; joined together they are the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK), F.lit(0))


def hash_pair(chunk: Column, salt: int) -> Column:
    """A 128-bit identifier: two 64-bit hashes with different starts."""
    return F.struct(F.xxhash64(F.lit(salt), chunk).alias("a"),
                    F.xxhash64(F.lit(~salt), chunk).alias("b"))


def verified_salt(docs: DataFrame, identify: Callable[[Column, int], Column] = hash_pair) -> int:
    """The first salt under which no two different chunks share an identifier."""
    pieces = docs.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    salt = 0
    while True:
        # Copies of a chunk meet before the shuffle, so a common one is cheap.
        contents = pieces.select(identify(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if contents.groupBy("id").count().filter("count > 1").isEmpty():
            return salt
        salt += 1


def find_copies(docs: DataFrame,
                identify: Callable[[Column, int], Column] = hash_pair) -> DataFrame:
    """Group ``docs`` (doc_id, text) by equal text and choose the row that stays.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256. Null
    texts count as empty, and empty texts equal each other. The largest doc_id
    stays; of rows that repeat that doc_id too, exactly one is kept. Null ids
    rank below all others.
    """
    salt = verified_salt(docs, identify)
    text = F.coalesce("text", F.lit(""))
    recipes = stage(docs.select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("member"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks(text), lambda c: identify(c, salt)).alias("recipe")), "recipes")
    repeated = stage(
        recipes.groupBy("recipe").agg(F.max("member").alias("keep"), F.count("*").alias("size"))
        .filter("size > 1"), "repeated")
    return recipes.join(repeated, "recipe", "left").select(
        F.col("member.doc_id").alias("doc_id"),
        F.coalesce("keep", "member")["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("keep") == F.col("member"), F.lit(True)).alias("kept"),
        "text_sha256")
