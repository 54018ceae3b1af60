"""Bring a published warehouse up to date with a new feed, recomputing only what the feed touches.

The finest facts, province days and district months, are summed again from
staging, for the groups that gained or lost rows and from the months they lie
in. The coarser facts add up the finer ones. All other rows stay as they are,
with their ids, and parts of tables that hold none of these groups are not
even read. Everything is switched in at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.config import materialize
from tallystar.functions.dates import month_bucket, period
from tallystar.operators.catalog import resolve_measures
from tallystar.operators.dimensions import DISTRICT_MAPPING, PROVINCE_MAPPING, dim_case, dimension
from tallystar.operators.keys import null_safe_join, with_surrogate_key
from tallystar.operators.rollup import rollup_measures
from tallystar.plans import facts
from tallystar.plans.facts import UNPARSED, FactSpec, fact_part
from tallystar.plans.ingest import STAGING_UPSERT_SQL, upsert_staging
from tallystar.plans.staging import months_of, report_month
from tallystar.plans.warehouse import STAGING, refresh
from tallystar.sinks.versions import Publish, Table, latest_parts, read_version

# Facts summed from staging, each followed by those that add up the one before.
CHAINS = (
    (facts.PROVINCE_DAILY, facts.PROVINCE_MONTHLY, facts.PROVINCE_YEARLY),
    (facts.DISTRICT_MONTHLY, facts.DISTRICT_YEARLY),
)


def _coarser(finer: FactSpec, spec: FactSpec) -> Column:
    """The period of ``spec`` that a period of the ``finer`` fact belongs to."""
    return month_bucket(finer.period_name) if finer.grain == "date" else F.substring(finer.period_name, 1, 4)


def _replace_groups(current: DataFrame, totals: DataFrame, touched: DataFrame, spec: FactSpec, last_id: int) -> DataFrame:
    """``current`` with the ``touched`` groups replaced by ``totals``; rows that stay keep their id, others go on after ``last_id``."""
    group = [spec.geo_name, spec.period_name]
    kept = null_safe_join(current, touched, group, "left_anti")
    known = materialize(null_safe_join(totals, current.select("id", *group, "case_id"), [*group, "case_id"], "left"), "touched_totals")
    added = with_surrogate_key(known.where("id IS NULL").drop("id"), [*group, "case_id"]).withColumn("id", F.col("id") + last_id)
    return reduce(DataFrame.unionByName, [kept, known.where("id IS NOT NULL"), added]).select(spec.schema.names)


def _update_dimension(spark: SparkSession, database: str, name: str, mapping: dict[str, str], removed: DataFrame, merged: DataFrame, months: list[str]) -> Table:
    """The dimension with the tuples of merged months, without those that no row of any month holds any more."""
    here = dimension(merged, mapping)
    gone = materialize(dimension(removed, mapping).subtract(here), "vanished_tuples")
    if not gone.isEmpty():
        others = [key.split("/", 1)[1] for key in latest_parts(spark, database)[1] if key.startswith(f"{STAGING}/")]
        elsewhere = read_version(spark, database, STAGING, parts=[month for month in others if month not in months])
        gone = gone.subtract(dimension(elsewhere, mapping))
    return Table(name, spark.table(f"{database}.{name}").subtract(gone).union(here).distinct())


def update_warehouse(spark: SparkSession, database: str, new_rows: DataFrame, catalog: DataFrame) -> None:
    """Merge ``new_rows`` into the staging that ``database`` keeps and update its facts and dimensions.

    The warehouse must have been published with its staging (see
    :func:`tallystar.plans.warehouse.refresh`). New rows replace every
    (district, raw date) pair they carry. Without new rows nothing changes, and
    the same rows twice give the same tables. Another catalog than the published
    one changes every group, so then all facts are built anew. Coarser totals
    add doubles, which is exact for whole numbers below 2^53.
    """
    columns = spark.table(f"{database}.{STAGING}").columns
    measures = resolve_measures(catalog, columns)
    incoming = materialize(new_rows.select(*columns), "incoming_rows")
    months = months_of(incoming)
    if not months:
        return
    if sorted(dim_case(catalog).collect()) != sorted(spark.table(f"{database}.dim_case").collect()):
        refresh(spark, upsert_staging(spark.table(f"{database}.{STAGING}"), incoming), catalog, database, keep_staging=True)
        return
    before = read_version(spark, database, STAGING, parts=months).select(*columns)
    pairs = incoming.select("kode_kab", "tanggal").distinct()
    removed = materialize(null_safe_join(before, pairs, ["kode_kab", "tanggal"], "left_semi"), "replaced_rows")
    changed = incoming.unionByName(removed)
    years = list({UNPARSED if month == UNPARSED else month[:4] for month in months})
    with Publish(spark, database) as publish:
        publish.write([Table(STAGING, upsert_staging(before, incoming), report_month(), months)])
        merged = publish.written(STAGING).select(*columns)

        def update_facts(finest: FactSpec, *coarser: FactSpec) -> None:
            keys = {finest.geo_name: F.col(finest.geo_source).cast("string"), finest.period_name: period(F.col("tanggal").cast("string"), finest.grain)}
            touched = materialize(changed.select(*(key.alias(name) for name, key in keys.items())).distinct(), "touched_groups")
            rows = null_safe_join(merged.withColumns(keys), touched, list(keys), "left_semi")
            totals = rollup_measures(rows, measures, {name: F.col(name) for name in keys})
            for finer, spec in zip([None, finest, *coarser], [finest, *coarser]):
                if finer:
                    wider = {spec.geo_name: F.col(spec.geo_name), spec.period_name: _coarser(finer, spec)}
                    touched = touched.select(*(key.alias(name) for name, key in wider.items())).distinct()
                    rows = null_safe_join(publish.written(finer.name).withColumns(wider), touched, list(wider), "left_semi")
                    totals = rows.groupBy(*wider, "case_id").agg(F.sum("total").alias("total"))
                current = read_version(spark, database, spec.name, parts=years)
                last_id = spark.table(f"{database}.{spec.name}").agg(F.max("id")).first()[0] or 0
                publish.write([Table(spec.name, _replace_groups(current, totals, touched, spec, last_id), fact_part(spec), years)])

        def update_dimension(name: str, mapping: dict[str, str]) -> None:
            publish.write([_update_dimension(spark, database, name, mapping, removed, merged, months)])

        # None of these needs another: run them side by side.
        with ThreadPoolExecutor() as pool:
            running = [pool.submit(update_facts, *chain) for chain in CHAINS]
            running += [pool.submit(update_dimension, *dim) for dim in (("dim_province", PROVINCE_MAPPING), ("dim_district", DISTRICT_MAPPING))]
            for done in running:
                done.result()


def published_facts(spark: SparkSession, database: str) -> DataFrame:
    """The five published facts as one long table, tagged by grain."""
    parts = [
        spark.table(f"{database}.{spec.name}").select(
            F.lit(spec.name).alias("grain"), F.col(spec.geo_name).alias("geo_id"), F.col(spec.period_name).alias("period"), "case_id", "total"
        )
        for spec in facts.WAREHOUSE_FACTS
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement of the facts after a feed has been merged into staging.
UPDATED_FACTS_SQL = f"WITH merged AS ({STAGING_UPSERT_SQL}) {facts.ALL_GRAIN_ROLLUP_SQL.replace('case_staging', 'merged')}"
