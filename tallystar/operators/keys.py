"""Dense, deterministic surrogate keys without a global sort on one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition. Here rows are numbered inside their leading-key partition,
and each partition gets an offset from a running sum over a table with one row
per leading key. That table is tiny next to the data (one row per geography),
so its window and the join back are cheap; the join is left to adaptive
execution, which broadcasts it when its measured size allows and sort-merges
it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL, keeping one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def with_dense_rank(df: DataFrame, keys: Sequence[str], name: str = "_rank") -> DataFrame:
    """Add 0-based ranks 1..N-1 over distinct ``keys`` tuples, ascending, NULLs first.

    ``df`` must hold one row per ``keys`` tuple (for example an aggregate). The
    last key orders rows inside each partition of the leading keys; the leading
    keys order the partitions. With a single key the whole table is one
    partition, so use at least two keys on large inputs.
    """
    keys = list(keys)
    lead, last = keys[:-1], keys[-1]
    if not lead:
        w = Window.orderBy(_asc(last))
        return df.withColumn(name, F.row_number().over(w) - 1)
    inside = Window.partitionBy(*lead).orderBy(_asc(last))
    ranked = df.withColumn("__pos", F.row_number().over(inside) - 1)
    sizes = ranked.groupBy(*lead).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(*[_asc(k) for k in lead]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*lead, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    joined = null_safe_join(ranked, offsets, lead)
    return joined.withColumn(name, (F.col("__off") + F.col("__pos")).cast("long")).drop("__off", "__pos")


def with_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str = "id") -> DataFrame:
    """Number rows 1..N by ``order_by`` ascending, NULLs first; ties broken arbitrarily.

    Intended for tables whose ``order_by`` columns form a key.
    """
    ranked = with_dense_rank(df, order_by, "__rank")
    return ranked.withColumn(name, F.col("__rank") + 1).drop("__rank")
