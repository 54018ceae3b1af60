"""Exactly-once output of micro-batches whose rows replace earlier ones.

Streaming aggregations emit, per micro-batch, the new running totals of the
groups that changed (update mode). Each batch is written by ``foreachBatch``
into its own folder ``batch_id=<n>/attempt=<uuid>``; a write that finished has
a ``_SUCCESS`` marker. A batch replayed after a stop writes a new attempt
folder instead of touching the old one, and readers take exactly one finished
attempt per batch, so nothing is counted twice or lost. The current total of
a key is its row in the latest batch that mentions it.

:meth:`VersionedBatchSink.compact` folds everything up to the latest batch
into one base snapshot ``base_upto=<n>/attempt=<uuid>``; readers then start
from the newest finished base and only add the batches after it, so reading
stays proportional to the groups plus recent changes, not to the stream's
age. Older folders are left in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
BASE = "base_upto"


def _finished(spark: SparkSession, path: str, prefix: str, after: int = -1) -> dict[int, str]:
    """``{n: folder}`` of the first finished attempt below each ``<prefix>=<n>`` folder with n past ``after``.

    Listing goes through the Hadoop FileSystem of the session, so it works on
    any storage Spark can write to; only folder names reach the driver.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for entry in fs.listStatus(root):
        name = entry.getPath().getName()
        if not entry.isDirectory() or not name.startswith(f"{prefix}=") or int(name.split("=", 1)[1]) <= after:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(entry.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            found[int(name.split("=", 1)[1])] = attempts[0]
    return found


class VersionedBatchSink:
    """``foreachBatch`` target that keeps every batch's changed rows, once."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{self.path}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}")

    def _read(self, spark: SparkSession, schema, folders: Sequence[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def read_all(self, spark: SparkSession, schema) -> DataFrame:
        """Rows from the newest finished base and every finished batch after it, with ``batch_id``."""
        bases = _finished(spark, self.path, BASE)
        upto = max(bases) if bases else -1
        parts = []
        if bases:
            parts.append(self._read(spark, schema, [bases[upto]]).withColumn(BATCH, F.lit(upto).cast("long")))
        folders = list(_finished(spark, self.path, BATCH, upto).values())
        if folders:
            # One scan of all recent batch folders; batch_id comes from the folder names.
            batches = spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
            parts.append(batches.drop("attempt").withColumn(BATCH, F.col(BATCH).cast("long")))
        if not parts:
            return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_latest(self, spark: SparkSession, schema, keys: Sequence[str]) -> DataFrame:
        """The latest committed row of each key (NULL keys compare equal)."""
        rows = self.read_all(spark, schema)
        values = [c for c in rows.columns if c not in keys and c != BATCH]
        # max_by combines map-side: a key updated by many batches stays cheap.
        latest = rows.groupBy(*keys).agg(*[F.max_by(c, BATCH).alias(c) for c in values])
        return latest.select(*[c for c in rows.columns if c != BATCH])

    def batches_since_base(self, spark: SparkSession) -> int:
        """Finished batches a reader must add to the newest base."""
        bases = _finished(spark, self.path, BASE)
        upto = max(bases) if bases else -1
        return len(_finished(spark, self.path, BATCH, upto))

    def compact(self, spark: SparkSession, schema, keys: Sequence[str]) -> int | None:
        """Write the current rows as a base snapshot; returns the batch it covers."""
        batches = _finished(spark, self.path, BATCH, max(_finished(spark, self.path, BASE), default=-1))
        if not batches:
            return None
        upto = max(batches)
        current = self.read_latest(spark, schema, keys)
        current.write.parquet(f"{self.path}/{BASE}={upto}/attempt={uuid.uuid4().hex}")
        return upto
