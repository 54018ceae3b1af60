"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.store import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    that. Chains shorten by a constant factor each time. All work is done by
    aggregates and joins; each round's links are kept on shared storage.
    Links of a node to itself, and links with a null end, count for nothing.
    """
    greater, smaller = F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")
    pairs = keep(links.where("a <> b").select(greater, smaller).distinct(), "links")
    state = None
    while (now := _fingerprint(pairs)) != state:
        state = now
        both = pairs.select("v", "u").unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("least"))
        # Each larger neighbour u of v goes to the smallest node around v.
        raised = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("least").alias("u")).distinct()
        least = raised.groupBy("v").agg(F.min("u").alias("least"))
        lowered = raised.join(least, "v").where("u <> least").select(F.col("u").alias("v"), F.col("least").alias("u"))
        pairs = keep(lowered.unionByName(least.select("v", F.col("least").alias("u"))).distinct(), "links")
    return pairs.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
        pairs.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    )


def _fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
