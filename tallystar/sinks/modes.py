"""Table write modes, published so a failure never leaves a half-written table.

Modes:

* ``replace``  – rows and schema of any existing target are replaced.
* ``reload``   – the target keeps its definition (column order, types, format,
  comment, properties, location) and only its rows are replaced; created from
  the rows when absent.
* ``recreate`` – the target is dropped and created from a declared schema.
* ``append``   – rows are added, columns matched by name; created when absent.

Every non-append write is first materialised into a new table named
``<target>__staged_<run>`` in the target's namespace. Only when every staged
write of a :func:`publish` call has succeeded are the targets swapped in, by
renaming each old table aside and its staged table in, which are catalog
operations. A reload copies the staged rows into its target instead, and drops
them when they have arrived. A failure while computing or staging leaves all
targets as they were. A stop during the swap phase can leave some targets new and some old;
rerunning the same publish converges to the same tables. Staged tables of a
stopped run keep their unique names and are never reused.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.operators.conform import conform

REPLACE = "replace"
RELOAD = "reload"
RECREATE = "recreate"
APPEND = "append"
MODES = (REPLACE, RELOAD, RECREATE, APPEND)


@dataclass
class TableWrite:
    """One table to publish: rows, qualified target name, mode, declared schema."""

    df: DataFrame
    table: str
    mode: str
    schema: T.StructType | None = None
    partition_by: tuple[str, ...] = ()


def quote(name: str) -> str:
    """Backtick-quote each part of a possibly qualified table name."""
    return ".".join(f"`{p.strip('`')}`" for p in name.split("."))


def _select_like(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of ``df`` by name, in the target's order, cast to the target's types."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in target.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"rows lack target columns {missing}")
    extra = sorted(set(by_lower) - {f.name.lower() for f in target.fields})
    if extra:
        raise ValueError(f"rows carry columns the target lacks: {extra}")
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.fields])


def _stage(spark: SparkSession, w: TableWrite, staged: str) -> None:
    exists = spark.catalog.tableExists(w.table)
    if w.mode == RELOAD and exists:
        _select_like(w.df, spark.table(w.table).schema).write.format("parquet").saveAsTable(staged)
        return
    rows = w.df
    if w.mode == RECREATE:
        if w.schema is None:
            raise ValueError(f"recreate of {w.table} needs a declared schema")
        rows = conform(rows, w.schema)
    writer = rows.write.format("parquet")
    if w.partition_by:
        writer = writer.partitionBy(*w.partition_by)
    writer.saveAsTable(staged)


def _swap(spark: SparkSession, target: str, staged: str, partitioned: bool = False) -> None:
    """Move the old table aside, the staged one in, and drop the old one; put it back if the move fails."""
    old = f"{target}__old_{uuid.uuid4().hex[:12]}" if spark.catalog.tableExists(target) else None
    if old:
        spark.sql(f"ALTER TABLE {quote(target)} RENAME TO {quote(old)}")
    try:
        spark.sql(f"ALTER TABLE {quote(staged)} RENAME TO {quote(target)}")
    except Exception:
        if old:
            spark.sql(f"ALTER TABLE {quote(old)} RENAME TO {quote(target)}")
        raise
    if old:
        spark.sql(f"DROP TABLE {quote(old)}")
    if partitioned:
        # A rename moves the partition folders; resync the catalog's
        # partition list with the folders now under the new name.
        spark.sql(f"REPAIR TABLE {quote(target)} SYNC PARTITIONS")


def _refill(spark: SparkSession, target: str, staged: str) -> None:
    """Replace the rows of an existing table, and nothing else of it, with the staged ones."""
    _select_like(spark.table(staged), spark.table(target).schema).write.insertInto(target, overwrite=True)
    spark.sql(f"DROP TABLE {quote(staged)}")


def _append(spark: SparkSession, w: TableWrite) -> None:
    if spark.catalog.tableExists(w.table):
        _select_like(w.df, spark.table(w.table).schema).write.insertInto(w.table)
    else:
        rows = conform(w.df, w.schema) if w.schema is not None else w.df
        rows.write.format("parquet").saveAsTable(w.table)


@dataclass
class Staged:
    """A write whose rows are materialised and waiting to be swapped in."""

    write: TableWrite
    staged_table: str | None  # None for appends, which run at swap time


def stage_all(spark: SparkSession, writes: Sequence[TableWrite], max_parallel: int = 8) -> list[Staged]:
    """Materialise every non-append write into a new staged table; targets untouched."""
    for w in writes:
        if w.mode not in MODES:
            raise ValueError(f"unknown write mode {w.mode!r}; expected one of {MODES}")
    run = uuid.uuid4().hex[:12]
    staged = [Staged(w, None if w.mode == APPEND else f"{w.table}__staged_{run}") for w in writes]
    todo = [s for s in staged if s.staged_table is not None]
    if max_parallel > 1 and len(todo) > 1:
        # Independent tables are written as concurrent Spark jobs, so small
        # tables do not leave the cluster idle while they run one by one.
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(todo))) as pool:
            for f in [pool.submit(_stage, spark, s.write, s.staged_table) for s in todo]:
                f.result()
    else:
        for s in todo:
            _stage(spark, s.write, s.staged_table)
    return staged


# Swaps are short catalog operations; serialising them keeps two publishes
# from threads of one application from interleaving a drop and a rename.
_SWAP_LOCK = threading.Lock()


def swap_all(spark: SparkSession, staged: Sequence[Staged]) -> None:
    """Swap staged tables in, then run the appends."""
    with _SWAP_LOCK:
        for s in staged:
            if s.staged_table is None:
                continue
            if s.write.mode == RELOAD and spark.catalog.tableExists(s.write.table):
                _refill(spark, s.write.table, s.staged_table)
            else:
                _swap(spark, s.write.table, s.staged_table, bool(s.write.partition_by))
    for s in staged:
        if s.staged_table is None:
            _append(spark, s.write)


def publish(spark: SparkSession, writes: Sequence[TableWrite]) -> None:
    """Stage every write, then swap them all in; appends run after the swaps."""
    swap_all(spark, stage_all(spark, writes))


def write_table(
    df: DataFrame, table: str, mode: str, schema: T.StructType | None = None, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Publish one table and return it read back from the catalog."""
    spark = df.sparkSession
    publish(spark, [TableWrite(df, table, mode, schema, partition_by)])
    return spark.table(table)
