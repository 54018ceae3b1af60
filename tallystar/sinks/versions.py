"""Tables that are published together: one small record switches all of them at once.

Each table ``t`` keeps its rows in ``t__parts``, partitioned by a part (such as
a year) and by the version that wrote it. The table ``published_versions`` gets
one row per publish, which says for every part of every table which version
holds it. ``t`` itself is a view on the parts that the latest row names, so a
reader sees all tables before a publish or all after it, wherever it stops. A
publish that stops before its row leaves rows that no one reads.

A publish may replace some parts only; the rest stay where they are. Earlier
versions stay readable (:func:`read_version`) until their partitions are
dropped. One publish at a time may run in a namespace.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sinks.modes import quote

VERSIONS = "published_versions"
PART, VERSION = "__part", "__version"
WHOLE = "all"


@dataclass
class Table:
    """Rows to publish as table ``name``.

    ``part`` gives each row its part, never null; without it the table has one
    part. ``replaces`` lists the parts that the rows stand for, those left
    without rows included; without it they stand for the whole table.
    """

    name: str
    rows: DataFrame
    part: Column | None = None
    replaces: Sequence[str] | None = None


def latest_parts(spark: SparkSession, database: str) -> tuple[str, dict[str, str]]:
    """The latest version, and the version that holds each ``table/part``; empty before the first publish."""
    if not spark.catalog.tableExists(f"{database}.{VERSIONS}"):
        return "", {}
    row = spark.table(f"{database}.{VERSIONS}").agg(F.max("version"), F.max_by("parts", "version")).first()
    return row[0] or "", row[1] or {}


def _write(spark: SparkSession, database: str, table: Table, version: str) -> None:
    """Add the rows to the table's parts under a version that no reader knows yet."""
    name = f"{database}.{table.name}__parts"
    rows = table.rows.withColumns({PART: F.lit(WHOLE) if table.part is None else table.part, VERSION: F.lit(version)})
    if table.part is not None:
        rows = rows.hint("rebalance", PART)  # a few files of good size for each part
    if not spark.catalog.tableExists(name):
        rows.write.format("parquet").partitionBy(PART, VERSION).saveAsTable(name)
        return
    held = spark.table(name).schema
    if added := [field for field in table.rows.schema if field.name not in held.names]:
        spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({', '.join(f'`{field.name}` {field.dataType.simpleString()}' for field in added)})")
        held = spark.table(name).schema
    value = lambda field: F.col(f"`{field.name}`") if field.name in rows.columns else F.lit(None)
    rows.select(*(value(field).cast(field.dataType).alias(field.name) for field in held)).write.insertInto(name)


def _show(spark: SparkSession, database: str, table: Table) -> None:
    """Make the table's view, if it does not show these columns yet."""
    view = f"{database}.{table.name}"
    if spark.catalog.tableExists(view) and spark.table(view).columns == table.rows.columns:
        return
    latest = f"(SELECT max_by(parts, version) FROM {quote(f'{database}.{VERSIONS}')})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote(view)} AS SELECT {', '.join(f'`{c}`' for c in table.rows.columns)} "
        f"FROM {quote(f'{view}__parts')} WHERE {VERSION} = try_element_at({latest}, '{table.name}/' || {PART})"
    )


def _commit(spark: SparkSession, database: str, version: str, parts: dict[str, str]) -> None:
    """Add the record that switches every table: one row in one file."""
    held = F.map_from_arrays(*(F.lit(list(names)).cast("array<string>") for names in (parts.keys(), parts.values())))
    spark.range(1, numPartitions=1).select(F.lit(version), held).write.insertInto(f"{database}.{VERSIONS}")


_PUBLISHING = threading.RLock()


class Publish:
    """A publish in steps: tables written within the ``with`` block are switched in together when it ends without an error."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database, self.tables = spark, database, []

    def __enter__(self) -> Publish:
        _PUBLISHING.acquire()
        self.before, self.parts = latest_parts(self.spark, self.database)
        self.version = f"{int(self.before[:10] or 0) + 1:010d}-{uuid.uuid4().hex[:12]}"
        return self

    def write(self, tables: Sequence[Table], max_parallel: int = 8) -> None:
        """Write tables as concurrent Spark jobs, so that small ones do not leave a cluster idle."""
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            for written in [pool.submit(_write, self.spark, self.database, table, self.version) for table in tables]:
                written.result()
        self.tables += tables

    def written(self, name: str) -> DataFrame:
        """The rows that this publish has written to a table so far."""
        return self.spark.table(f"{self.database}.{name}__parts").where(F.col(VERSION) == self.version).drop(PART, VERSION)

    def __exit__(self, kind, error, trace) -> None:
        try:
            if kind is None:
                self._switch()
        finally:
            _PUBLISHING.release()

    def _switch(self) -> None:
        for table in self.tables:
            replaced = [key.split("/", 1)[1] for key in self.parts if key.startswith(f"{table.name}/")] if table.replaces is None else table.replaces
            name = quote(f"{self.database}.{table.name}__parts")
            written = self.spark.sql(f"SHOW PARTITIONS {name} PARTITION ({VERSION} = '{self.version}')").collect()
            new = [row.partition.split("/")[0].split("=", 1)[1] for row in written]
            self.parts |= {f"{table.name}/{part}": self.version for part in (*replaced, *new)}
        if not self.before:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(f'{self.database}.{VERSIONS}')} (version string, parts map<string,string>) USING parquet")
        for table in self.tables:
            _show(self.spark, self.database, table)
        _commit(self.spark, self.database, self.version, self.parts)


def publish_together(spark: SparkSession, database: str, tables: Sequence[Table]) -> str:
    """Write all tables, then switch readers to them in one step; returns the new version.

    Columns are matched by name; new ones are added to a table, and kept ones
    keep their type. When a table's columns change, its view follows just
    before the switch and shows new columns as null until then.
    """
    with Publish(spark, database) as publish:
        publish.write(tables)
    return publish.version


def publish_table(df: DataFrame, database: str, name: str, part: Column | None = None) -> DataFrame:
    """Publish one table and return it read back."""
    publish_together(df.sparkSession, database, [Table(name, df, part)])
    return df.sparkSession.table(f"{database}.{name}")


def read_version(spark: SparkSession, database: str, name: str, version: str | None = None, parts: Sequence[str] | None = None) -> DataFrame:
    """A table as a version published it (the latest by default), of which only the given ``parts`` are read."""
    if version is None:
        _, held = latest_parts(spark, database)
    else:
        held = spark.table(f"{database}.{VERSIONS}").where(F.col("version") == version).first()["parts"]
    own = {key.split("/", 1)[1]: at for key, at in held.items() if key.startswith(f"{name}/")}
    chosen = [F.struct(F.lit(part), F.lit(at)) for part, at in own.items() if parts is None or part in parts]
    wanted = F.struct(PART, VERSION).isin(*chosen) if chosen else F.lit(False)
    return spark.table(f"{database}.{name}__parts").where(wanted).drop(PART, VERSION)
