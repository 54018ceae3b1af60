"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts, texts_of

# A text that holds more than one row in so many is dealt over SALTS parts.
# Fewer than this many texts can, so their hashes are safe to broadcast.
HOT_ONE_IN = 2000
SALTS = 64

EXACT_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)
"""


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Every document with the row that stays of those whose texts are equal.

    Texts are equal when identical after each run of white space has become one
    blank. Sampled splitters deal the texts into ranges, an external sort puts
    equal ones next to each other, and neighbours are compared in full. A text
    held by a large share of the rows is dealt over several ranges; the first
    row of each then stands for it in a second comparison.

    Returns ``doc_id``, ``keep_id`` (the smallest of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). A null text counts as
    empty. A null ``doc_id`` comes before every other; rows that repeat the
    smallest ``doc_id`` of a group are all kept.
    """
    normal = texts_of(docs).select("doc_id", F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ").alias("normal"))
    sizes = normal.groupBy(F.xxhash64("normal").alias("hot")).count()
    hot = sizes.where(F.col("count") * HOT_ONE_IN > docs.count()).select("hot")
    salt = F.when(F.col("hot").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    salted = normal.join(F.broadcast(hot), F.xxhash64("normal") == F.col("hot"), "left").withColumn("salt", salt)

    # The splitters hold how a text begins and its hash, so that long texts are not sampled whole.
    # A range holds all of a text with one salt, and the window needs no other shuffle.
    begins = ("begin", "hash", "salt")
    ranged = salted.withColumns({"begin": F.substring("normal", 1, 32), "hash": F.xxhash64("normal")}).repartitionByRange(*begins)
    same = Window.partitionBy(*begins, "normal").orderBy("doc_id")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_of_hot = F.col("hot").isNotNull() & (F.row_number().over(same) == 1)
    compared = keep(
        ranged.select(
            "doc_id",
            "hot",
            F.first("doc_id").over(whole).alias("part_keep"),
            F.count(F.lit(1)).over(whole).alias("part_size"),
            F.sha2("normal", 256).alias("text_sha256"),
            F.when(first_of_hot, F.col("normal")).alias("hot_text"),
        ),
        "sorted-texts",
    )

    # At most HOT_ONE_IN texts times SALTS parts, three numbers and a digest each.
    same_text = Window.partitionBy("hot_text")
    parts = compared.where("hot_text is not null").select(
        F.col("text_sha256").alias("part_text"),
        F.col("part_keep").alias("part"),
        F.first("part_keep").over(same_text.orderBy("part_keep").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_keep"),
        F.sum("part_size").over(same_text).alias("all_size"),
    )
    joined = compared.join(F.broadcast(parts), (F.col("text_sha256") == F.col("part_text")) & F.col("part_keep").eqNullSafe(F.col("part")) & F.col("hot").isNotNull(), "left")
    in_parts = F.col("part_text").isNotNull()
    keep_id = F.when(in_parts, F.col("all_keep")).otherwise(F.col("part_keep"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(in_parts, F.col("all_size")).otherwise(F.col("part_size")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def exact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of all documents, dropped ones included."""
    return group_equal_texts(read_texts(spark, root))
