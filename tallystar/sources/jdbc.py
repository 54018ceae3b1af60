"""Relational sources over JDBC: parallel range scans and database-evaluated queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a whole table in ``num_partitions`` parallel ranges of a numeric column.

    Spark turns the bounds into one ``WHERE`` range per task; the first and
    last ranges are open-ended, so every row is read exactly once even when the
    bounds are off. The bounds only shape the split: pass the column's min and
    max (for example from :func:`column_bounds`) for even ranges.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Min and max of a numeric column, evaluated by the database."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = read_jdbc_query(spark, url, q, properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a query the database evaluates (for example a grouped sum)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


# A grouped sum pushed to the source database: per (province, raw date) the
# sum of one measure column, NULL when every value is NULL.
PROVINCE_DAILY_MEASURE_QUERY = (
    "SELECT kode_prov AS province_id, tanggal AS date, CAST(SUM({measure}) AS DOUBLE PRECISION) AS total "
    "FROM {table} GROUP BY kode_prov, tanggal"
)


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def read_province_daily_measure(spark: SparkSession, url: str, table: str, measure: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Daily province totals of one measure, summed by the source database.

    ``measure`` and ``table`` are checked to be plain identifiers before they
    are placed in the statement.
    """
    for name in (measure, table):
        if not _IDENTIFIER.match(name):
            raise ValueError(f"not a plain identifier: {name!r}")
    return read_jdbc_query(spark, url, PROVINCE_DAILY_MEASURE_QUERY.format(measure=measure, table=table), properties)
