"""The daily feed job: landed payloads -> staging -> warehouse, all or nothing.

:func:`stage_feed` writes the staging table with its side tables (rejected
payloads, quarantined measure values, the measure catalog).
:func:`feed_to_warehouse` stages the feed and builds the eight warehouse tables
from that staged snapshot, then switches to all twelve tables in one step: a run
that stops anywhere leaves every published table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.config import materialize
from tallystar.operators.catalog import catalog_measures
from tallystar.operators.dimensions import dim_case
from tallystar.plans import ingest
from tallystar.plans.staging import report_month
from tallystar.plans.warehouse import STAGING, manifest, warehouse_tables
from tallystar.sinks.versions import Publish, Table, publish_together
from tallystar.sources.http import BatchFetcher, fetch_payloads, http_batch_fetcher, land_payloads

REJECTS_TABLE = "payload_rejects"
QUARANTINE_TABLE = "measure_quarantine"
CATALOG_TABLE = "case_catalog"
LANDING_TABLE = "feed_payloads"
# Requests wait for answers most of the time, so they are spread however few there are.
FETCH_TASKS = 32


def _feed_tables(payloads: DataFrame, catalog: DataFrame, keep_payload_id: bool, fail_on_rejects: bool) -> list[Table]:
    """Staging, its side tables and the catalog, all from one pass over the bodies."""
    measures = catalog_measures(catalog)
    landed = ingest.land_records(payloads, measures)
    rejects = ingest.payload_rejects(payloads, ingest.landed_payloads(landed))
    if fail_on_rejects:
        ingest.assert_no_rejects(rejects)
    texts = ingest.used_texts(landed)
    if texts.isEmpty():
        raise ingest.NoAcceptedRecordsError("no accepted payload carried a record; nothing is published")
    staging = ingest.type_records(texts, measures)
    return [
        Table(REJECTS_TABLE, rejects),
        Table(QUARANTINE_TABLE, ingest.quarantine_from_texts(texts, measures)),
        Table(STAGING, staging if keep_payload_id else staging.drop("payload_id"), report_month()),
        Table(CATALOG_TABLE, dim_case(catalog)),
    ]


def stage_feed(
    spark: SparkSession, payloads: DataFrame, catalog: DataFrame, database: str, fail_on_rejects: bool = True
) -> DataFrame:
    """Publish staging, rejects, quarantine and catalog; return staging read back.

    ``payloads`` must be a landed (immutable) table so every output sees one
    snapshot. Raises :class:`ingest.NoAcceptedRecordsError` before writing when
    no record is accepted. By default a rejected payload also fails the run
    before any write (:class:`ingest.RejectedPayloadsError`); pass
    ``fail_on_rejects=False`` to publish the accepted ones and record the
    rejects.
    """
    tables = _feed_tables(payloads, catalog, True, fail_on_rejects)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    publish_together(spark, database, tables)
    return spark.table(f"{database}.{STAGING}")


def feed_to_warehouse(
    spark: SparkSession, payloads: DataFrame, catalog: DataFrame, database: str, fail_on_rejects: bool = True
) -> DataFrame:
    """Stage the feed, build the warehouse from that staging, publish all; return the manifest."""
    tables = _feed_tables(payloads, catalog, False, fail_on_rejects)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    with Publish(spark, database) as publish:
        publish.write(tables)
        publish.write(warehouse_tables(publish.written(STAGING), catalog))
    return manifest(spark, database)


def fetch_accepted(urls: DataFrame, fetcher: BatchFetcher | None = None, retries: int = 2, tasks: int = FETCH_TASKS) -> DataFrame:
    """The final response to every distinct ``url``: requests whose answer cannot be staged are repeated.

    ``fetcher`` also gets the number of earlier tries in the column ``attempt``.
    Each round of requests is fetched once, by ``tasks`` tasks, and kept on shared storage.
    """
    fetcher = fetcher or http_batch_fetcher(retries=0)
    urls = urls.dropDuplicates(["url"])
    pending, final = urls, []
    for attempt in range(retries + 1):
        answers = materialize(fetch_payloads(pending.withColumn("attempt", F.lit(attempt)), fetcher, tasks), "responses")
        outcomes = ingest.classify(answers.withColumn("payload_id", F.monotonically_increasing_id()))
        outcomes = materialize(outcomes.select("url", "outcome"), "response_outcomes")
        failed = outcomes.where(F.col("outcome") != ingest.ACCEPTED).select("url")
        if attempt == retries or failed.isEmpty():
            return reduce(DataFrame.unionByName, [*final, answers])
        final.append(answers.join(failed, "url", "left_anti").select(answers.columns))
        pending = urls.join(failed, "url", "left_semi")


def urls_to_warehouse(
    spark: SparkSession, urls: DataFrame, catalog: DataFrame, database: str, fetcher: BatchFetcher | None = None, retries: int = 2
) -> DataFrame:
    """The daily run from a table of feed URLs to the published warehouse; returns the manifest.

    The final response to every URL is landed in ``feed_payloads``, failures
    included. URLs without an accepted answer do not stop the run; when none has
    a record, nothing is published.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    landed = land_payloads(spark, fetch_accepted(urls, fetcher, retries), f"{database}.{LANDING_TABLE}")
    return feed_to_warehouse(spark, landed, catalog, database, fail_on_rejects=False)


def _feed_manifest_sql() -> str:
    from tallystar.plans.ingest import STAGE_FEED_SQL
    from tallystar.plans.warehouse import MANIFEST_SQL

    return f"WITH case_staging AS ({STAGE_FEED_SQL}) {MANIFEST_SQL}"


# DuckDB statement of the end-to-end manifest over views ``feed_payloads`` and ``case_catalog``.
FEED_MANIFEST_SQL = _feed_manifest_sql()
