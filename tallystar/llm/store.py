"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.config import run_folder
from tallystar.sources.tables import read_parquet_table


def read_texts(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and the whole ``text`` of every document; a null text counts as empty."""
    return texts_of(read_parquet_table(spark, root, "documents"))


def texts_of(docs: DataFrame) -> DataFrame:
    """Only the columns that text operators need, so that others can never clash with theirs."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage of ``spark.checkpoint.dir`` and read it back.

    Work behind it is done once, and a lost executor loses none of it.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{purpose}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_by(df: DataFrame, column: str, purpose: str) -> DataFrame:
    """Like ``keep``, in buckets by ``column``: joins by it alone need not shuffle these rows again."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"spark_catalog.default.kept_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, column).write.format("parquet").option("compression", "zstd").bucketBy(buckets, column)
    writer.option("path", run_folder(spark, f"llm/{purpose}")).saveAsTable(table)
    rows = spark.table(table)
    # Only the name goes; the files stay in the folder given above.
    spark.sql(f"DROP TABLE {table}")
    return rows
