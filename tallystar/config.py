"""Session-level settings shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "covid_dw"
# Namespace of the feed jobs: landed-payload staging, rejects, quarantine and
# the warehouse built from the feed, kept apart from the staging-based tables.
FEED_DATABASE = "covid_feed"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for what one run needs only while it lasts, derived from the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; jobs write
    their snapshots and lineage cuts below it. A
    local session without the setting gets a fresh temporary folder, since
    every executor of a local session shares the one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never reused folder below the scratch root for one run."""
    return f"{scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """Create the target namespace if absent and return its name.

    Its tables lie in a new folder below ``spark.sql.warehouse.dir``, apart from
    the scratch folders, which may expire. A session whose catalog forgets its
    tables so never meets the folders of an earlier one.
    """
    if not spark.catalog.databaseExists(name):
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def state_folder(spark: SparkSession, database: str, job: str, root: str) -> str:
    """Where a streaming job over the inputs below ``root`` keeps its state: the same folder on every run.

    It lies beside the tables of ``database`` and lasts as long as they do.
    """
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    location = spark.catalog.getDatabase(ensure_database(spark, database)).locationUri.rstrip("/")
    return f"{location}/_streams/{job}/{source}"


def materialize(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder below the scratch root and read it back.

    Cuts lineage like a reliable checkpoint, but the copy is columnar and
    compressed, so later reads prune columns and skip row groups. The folder
    lives on the shared storage named by ``spark.checkpoint.dir``; a lost
    executor never loses it.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"snapshots/{purpose}")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
