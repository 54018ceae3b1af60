"""Runnable jobs: each reads the feed tables below a folder and returns a DataFrame.

Every function here takes ``(spark, root)`` where ``root`` holds
``case_staging.parquet``, ``case_catalog.parquet`` and ``feed_payloads.parquet``.
Jobs that publish write into the ``covid_dw`` namespace, or ``covid_feed``
for the jobs that start from landed payloads (created if absent), and return
what they published, read back from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.config import DEFAULT_DATABASE, FEED_DATABASE, ensure_database, materialize, state_folder
from tallystar.operators.catalog import catalog_measures, check_catalog, resolve_measures
from tallystar.operators.dimensions import dim_case as _dim_case
from tallystar.operators.dimensions import dim_district as _dim_district
from tallystar.operators.dimensions import dim_province as _dim_province
from tallystar.plans import facts as F_
from tallystar.plans import feed, history, ingest, profile, reports, staging, update, warehouse
from tallystar.sinks.versions import publish_table
from tallystar.sources.tables import PAYLOADS, STAGING, read_catalog, read_payloads, read_staging, read_table_stream
from tallystar.streaming import feed as stream_feed
from tallystar.streaming import rollups


def _inputs(spark: SparkSession, root: str):
    staging = read_staging(spark, root)
    catalog = read_catalog(spark, root)
    return staging, catalog, resolve_measures(catalog, staging.columns)


def _publish_fact(spark: SparkSession, root: str, spec: F_.FactSpec) -> DataFrame:
    staging, _, measures = _inputs(spark, root)
    db = ensure_database(spark, DEFAULT_DATABASE)
    return publish_table(F_.build_fact(staging, measures, spec), db, spec.name, F_.fact_part(spec))


def province_daily(spark: SparkSession, root: str) -> DataFrame:
    """Totals per province and raw report date, one row per measure."""
    return _publish_fact(spark, root, F_.PROVINCE_DAILY)


def province_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Totals per province and calendar month, one row per measure."""
    return _publish_fact(spark, root, F_.PROVINCE_MONTHLY)


def province_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Totals per province and calendar year, one row per measure."""
    return _publish_fact(spark, root, F_.PROVINCE_YEARLY)


def district_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Totals per district and calendar month, one row per measure."""
    return _publish_fact(spark, root, F_.DISTRICT_MONTHLY)


def district_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Totals per district and calendar year in its own table."""
    return _publish_fact(spark, root, F_.DISTRICT_YEARLY)


def district_daily(spark: SparkSession, root: str) -> DataFrame:
    """Totals per district and raw report date (not published by the refresh)."""
    staging, _, measures = _inputs(spark, root)
    return F_.build_fact(staging, measures, F_.DISTRICT_DAILY)


def sub_district_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per sub-district for districts reporting below district level."""
    staging, _, measures = _inputs(spark, root)
    return F_.sub_district_monthly(staging, measures)


def province_daily_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Daily province totals on the parsed calendar date."""
    staging, _, measures = _inputs(spark, root)
    return F_.province_daily_parsed(staging, measures)


def status_group_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly province totals per measure group of the catalog."""
    staging, _, measures = _inputs(spark, root)
    return F_.status_group_monthly(staging, measures)


def all_grain_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The five warehouse facts from one pass, tagged by grain, without ids."""
    staging, _, measures = _inputs(spark, root)
    return F_.all_grain_rollup(staging, measures)


def dim_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct province code/name pairs."""
    db = ensure_database(spark, DEFAULT_DATABASE)
    return publish_table(_dim_province(read_staging(spark, root)), db, "dim_province")


def dim_district(spark: SparkSession, root: str) -> DataFrame:
    """Distinct district/province/name tuples."""
    db = ensure_database(spark, DEFAULT_DATABASE)
    return publish_table(_dim_district(read_staging(spark, root)), db, "dim_district")


def dim_case(spark: SparkSession, root: str) -> DataFrame:
    """Copy of the measure catalog."""
    db = ensure_database(spark, DEFAULT_DATABASE)
    return publish_table(_dim_case(read_catalog(spark, root)), db, "dim_case")


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the whole star schema from one snapshot; returns the manifest."""
    db = ensure_database(spark, DEFAULT_DATABASE)
    return warehouse.refresh(spark, read_staging(spark, root), read_catalog(spark, root), db)


def measure_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measure: rows, rows with a value, and whether the feed stopped sending it."""
    staging, _, measures = _inputs(spark, root)
    return reports.measure_null_report(staging, measures)


def staging_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows occurring more than once, with their number of copies."""
    return reports.staging_duplicates(read_staging(spark, root))


def dim_district_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """District codes under several names or provinces."""
    return reports.dim_district_conflicts(read_staging(spark, root))


def fact_grand_totals(spark: SparkSession, root: str) -> DataFrame:
    """Grand total per measure in staging and in each of the five facts."""
    staging, _, measures = _inputs(spark, root)
    return reports.fact_grand_totals(staging, measures)


def district_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest reported day and revision time per district."""
    return reports.district_freshness(read_staging(spark, root))


def district_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days a district skipped between its first and last report."""
    return reports.district_gaps(read_staging(spark, root))


def period_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct report-date text parsed into date, month and year."""
    return reports.period_buckets(read_staging(spark, root))


def catalog_check(spark: SparkSession, root: str) -> DataFrame:
    """The catalog rows with the problem that would stop a refresh."""
    staging, catalog = read_staging(spark, root), read_catalog(spark, root)
    return check_catalog(catalog, staging.columns)


def approx_reporting_districts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting districts per province and month."""
    return reports.approx_reporting_districts(read_staging(spark, root))


def approx_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of province daily totals."""
    staging, _, measures = _inputs(spark, root)
    return reports.approx_daily_quantiles(staging, measures)


def province_monthly_named(spark: SparkSession, root: str) -> DataFrame:
    """Province monthly fact with province and measure names attached."""
    staging, catalog, measures = _inputs(spark, root)
    return reports.province_monthly_named(staging, catalog, measures)


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that cannot be staged, with the reason; written to the rejects table."""
    db = ensure_database(spark, FEED_DATABASE)
    return publish_table(ingest.payload_rejects(_payloads(spark, root)), db, "payload_rejects")


def payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, record count and use of every fetched payload."""
    return ingest.payload_audit(_payloads(spark, root))


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every accepted payload, all fields as raw text."""
    catalog = read_catalog(spark, root)
    return ingest.json_records(_payloads(spark, root), catalog_measures(catalog))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field the feed sends, by JSON type, and known fields that it no longer sends."""
    return profile.feed_field_profile(_payloads(spark, root), catalog_measures(read_catalog(spark, root)))


def json_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records flattened under a schema inferred from the data."""
    return ingest.json_flatten(_payloads(spark, root))


def measure_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Measure values of the used records that are present but not integers; written."""
    catalog = read_catalog(spark, root)
    bad = ingest.measure_quarantine(_payloads(spark, root), catalog_measures(catalog))
    db = ensure_database(spark, FEED_DATABASE)
    return publish_table(bad, db, "measure_quarantine")


def stage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Wide staging from the landed payloads, with rejects, quarantine and catalog tables."""
    db = ensure_database(spark, FEED_DATABASE)
    return feed.stage_feed(spark, _payloads(spark, root), read_catalog(spark, root), db, fail_on_rejects=False)


def feed_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stage the landed feed and publish the star schema built from it; the manifest."""
    db = ensure_database(spark, FEED_DATABASE)
    return feed.feed_to_warehouse(spark, _payloads(spark, root), read_catalog(spark, root), db, fail_on_rejects=False)


def staging_upsert(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge the feed's records into ``staging_history``, replacing the district-days it carries.

    The folder's staging snapshot seeds the table when it is absent; later runs
    keep what earlier ones merged.
    """
    catalog = read_catalog(spark, root)
    new = ingest.stage_records(_payloads(spark, root), catalog_measures(catalog)).drop("payload_id")
    table = f"{ensure_database(spark, database)}.staging_history"
    if not spark.catalog.tableExists(table):
        staging.create_staging(spark, table, read_staging(spark, root))
    return staging.merge_into_staging(spark, table, new)


def warehouse_incremental(spark: SparkSession, root: str, database: str = "covid_daily") -> DataFrame:
    """Update a published warehouse with the landed feed; its five facts as one long table.

    The folder's staging snapshot seeds the warehouse when it is absent.
    """
    catalog = read_catalog(spark, root)
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.{warehouse.STAGING}"):
        warehouse.refresh(spark, read_staging(spark, root), catalog, database, keep_staging=True)
    new = ingest.stage_records(_payloads(spark, root), catalog_measures(catalog))
    update.update_warehouse(spark, database, new, catalog)
    return update.published_facts(spark, database)


def stream_province_daily(spark: SparkSession, root: str) -> DataFrame:
    """Province daily totals kept up to date by a stream over staging."""
    staging, _, measures = _inputs(spark, root)
    stream = read_table_stream(spark, root, STAGING)
    out = rollups.run_rollup(spark, stream, measures, rollups.province_daily_keys(), state_folder(spark, DEFAULT_DATABASE, "province_daily", root))
    return out.select("province_id", "case_id", "date", "total")


def stream_district_monthly(spark: SparkSession, root: str) -> DataFrame:
    """District monthly totals kept up to date by a stream over staging."""
    staging, _, measures = _inputs(spark, root)
    stream = read_table_stream(spark, root, STAGING)
    out = rollups.run_rollup(spark, stream, measures, rollups.district_monthly_keys(), state_folder(spark, DEFAULT_DATABASE, "district_monthly", root))
    return out.select("district_id", "case_id", "month", "total")


def stream_stage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Staging kept up to date by a stream over the landed payloads."""
    measures = catalog_measures(read_catalog(spark, root))
    stream = read_table_stream(spark, root, PAYLOADS)
    paths = stream_feed.FeedStreamPaths(state_folder(spark, FEED_DATABASE, "stage_feed", root))
    return stream_feed.run_feed_stream(spark, stream, measures, paths)


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.spread(read_payloads(spark, root))


def revision_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late each district's rows are revised after their report date."""
    return reports.revision_lag(read_staging(spark, root))


def facts_any_spelling(spark: SparkSession, root: str) -> DataFrame:
    """The five facts with codes and dates of any spelling merged into one group each."""
    staging, _, measures = _inputs(spark, root)
    return F_.facts_any_spelling(staging, measures)


def province_trend(spark: SparkSession, root: str) -> DataFrame:
    """Epidemic curve per province and measure, with its weekly average and running total."""
    staging, _, measures = _inputs(spark, root)
    return reports.province_trend(staging, measures)


def dim_district_history(spark: SparkSession, root: str) -> DataFrame:
    """The name each district bore from which day to which."""
    return history.dim_district_history(read_staging(spark, root))


def staging_current(spark: SparkSession, root: str) -> DataFrame:
    """History and the landed feed reduced to one current record per district-day; replaces ``staging_current`` once complete."""
    new = ingest.stage_records(_payloads(spark, root), catalog_measures(read_catalog(spark, root)))
    db = ensure_database(spark, DEFAULT_DATABASE)
    return publish_table(history.current_records(read_staging(spark, root), new), db, "staging_current")


def fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly district totals that the landed feed changes, with the old and the new value."""
    staging, _, measures = _inputs(spark, root)
    # The merge reads the new records twice; their bodies are parsed once.
    new = materialize(ingest.stage_records(_payloads(spark, root), measures), "fact_changes_records")
    return history.fact_changes(staging, new, measures)
