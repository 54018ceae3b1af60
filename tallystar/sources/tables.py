"""Readers for Parquet tables and catalog tables (full-table scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING = "case_staging"
CATALOG = "case_catalog"
PAYLOADS = "feed_payloads"


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table, for example ``covid_dw.province_daily``."""
    return spark.table(name)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, STAGING)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, CATALOG)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, PAYLOADS)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a file stream, whether it is one file or a folder of files.

    A file stream cannot start from a single file, so the path is given as a
    glob that matches exactly this name; a matched folder is listed again on
    every trigger, so files landing in it later join later micro-batches.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
