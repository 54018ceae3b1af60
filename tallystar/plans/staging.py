"""A long-lived staging table that daily feeds merge into.

Staging is kept in one part per month of the report date (``unparsed`` for
dates that give none). Every row of one (district, raw date) pair has the same
raw date and so lies in one part. A merge therefore reads and rewrites only the
months the new records touch: old rows of those months minus the pairs the feed
replaces, plus the new rows. A feed that carries the last sixty days rewrites
two or three months, not the whole history, and readers see all of them change
at once (see :mod:`tallystar.sinks.versions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.config import materialize
from tallystar.functions.dates import month_bucket
from tallystar.plans.facts import UNPARSED
from tallystar.plans.ingest import upsert_staging
from tallystar.sinks.versions import Table, publish_together, read_version


def report_month() -> Column:
    """The part of a staging row."""
    return F.coalesce(month_bucket("tanggal"), F.lit(UNPARSED))


def months_of(rows: DataFrame) -> list[str]:
    """The parts that rows fall into. Months have four-digit years, so the calendar bounds the list."""
    return [row[0] for row in rows.select(report_month()).distinct().collect()]


def create_staging(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the staging table, in place of any earlier rows."""
    database, name = table.split(".")
    publish_together(spark, database, [Table(name, rows, report_month())])
    return spark.table(table)


def merge_into_staging(spark: SparkSession, table: str, new_rows: DataFrame) -> DataFrame:
    """Replace every (district, raw date) pair ``new_rows`` carries; keep all others.

    Only months present in ``new_rows`` are read and rewritten. A table that
    does not exist yet is created from ``new_rows``. Returns the whole staging
    table read back.
    """
    if not spark.catalog.tableExists(table):
        return create_staging(spark, table, new_rows)
    database, name = table.split(".")
    columns = spark.table(table).columns
    # The new rows are used twice (months touched, then the merge): compute them once.
    incoming = materialize(new_rows.select(*columns), "staging_incoming")
    if months := months_of(incoming):
        merged = upsert_staging(read_version(spark, database, name, parts=months).select(*columns), incoming)
        publish_together(spark, database, [Table(name, merged, report_month(), months)])
    return spark.table(table)
