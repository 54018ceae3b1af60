"""The star schema: build all eight tables from one snapshot, publish, report.

A refresh validates the catalog against staging and refuses an empty
snapshot before anything is computed or written, writes all eight tables,
then switches them in together (see :mod:`tallystar.sinks.versions`).
Rerunning it replaces rather than appends, so two refreshes over the same
inputs give identical tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.config import materialize as write_snapshot
from tallystar.operators.catalog import CatalogError, Measure, resolve_measures
from tallystar.operators.dimensions import DISTRICT_MAPPING, PROVINCE_MAPPING, dim_case, dim_district, dim_province
from tallystar.operators.rollup import aggregate_groupings
from tallystar.plans.facts import WAREHOUSE_FACTS, fact_from_groupings, fact_part, grouping_keys
from tallystar.plans.staging import report_month
from tallystar.sinks.versions import Table, publish_together

DIMENSIONS = ("dim_province", "dim_district", "dim_case")
STAGING = "case_staging"
TABLES = (*DIMENSIONS, *(f.name for f in WAREHOUSE_FACTS))

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total_sum", T.DoubleType()),
    ]
)


class EmptySnapshotError(ValueError):
    """Staging holds no rows; publishing it would empty the warehouse."""


def warehouse_groupings(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """The sums of all five facts and the key tuples of two dimensions, from one aggregate of staging."""
    groupings = {spec.name: (spec.geo_source, spec.grain) for spec in WAREHOUSE_FACTS}
    groupings |= {"dim_province": tuple(PROVINCE_MAPPING), "dim_district": tuple(DISTRICT_MAPPING)}
    return aggregate_groupings(staging, measures, grouping_keys(), groupings)


def warehouse_tables(staging: DataFrame, catalog: DataFrame, allow_empty: bool = False) -> list[Table]:
    """Validate the inputs and return the eight tables, built from one snapshot.

    Raises :class:`CatalogError` or :class:`EmptySnapshotError` before any
    table is written.
    """
    measures = resolve_measures(catalog, staging.columns)
    # The aggregate and the catalog are written once to the shared scratch
    # folder: all eight tables see the same snapshot even if staging changes
    # while they are written. Each table reads only its own part of it.
    snapshot = write_snapshot(warehouse_groupings(staging, measures), "warehouse_snapshot", partition_by=("grouping",))
    if not allow_empty and snapshot.isEmpty():
        raise EmptySnapshotError("staging snapshot is empty; refusing to publish it")
    part = lambda name: snapshot.where(F.col("grouping") == name)
    tables = [
        Table("dim_province", dim_province(part("dim_province"))),
        Table("dim_district", dim_district(part("dim_district"))),
        Table("dim_case", write_snapshot(dim_case(catalog), "warehouse_catalog")),
    ]
    return tables + [Table(spec.name, fact_from_groupings(snapshot, measures, spec), fact_part(spec)) for spec in WAREHOUSE_FACTS]


def refresh(
    spark: SparkSession, staging: DataFrame, catalog: DataFrame, database: str, allow_empty: bool = False, keep_staging: bool = False
) -> DataFrame:
    """Publish the eight tables into ``database``, created if absent, and return the manifest.

    With ``keep_staging`` the staging rows are published beside them, by month,
    so that later feeds can update the warehouse
    (:func:`tallystar.plans.update.update_warehouse`).
    """
    tables = warehouse_tables(staging, catalog, allow_empty)
    if keep_staging:
        tables.append(Table(STAGING, staging, report_month()))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    publish_together(spark, database, tables)
    return manifest(spark, database)


def manifest(spark: SparkSession, database: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Row count and total sum per published table, read back from the catalog."""
    parts = []
    for name in tables:
        t = spark.table(f"{database}.{name}")
        total = F.sum("total").cast("double") if "total" in t.columns else F.lit(None).cast("double")
        parts.append(t.agg(F.count(F.lit(1)).alias("rows"), total.alias("total_sum")).select(F.lit(name).alias("table_name"), "rows", "total_sum"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["CatalogError", "EmptySnapshotError", "manifest", "refresh", "warehouse_groupings", "warehouse_tables"]


def _manifest_sql() -> str:
    from tallystar.operators.dimensions import DIM_CASE_SQL, DIM_DISTRICT_SQL, DIM_PROVINCE_SQL
    from tallystar.plans import facts

    parts = [
        ("dim_province", DIM_PROVINCE_SQL, False),
        ("dim_district", DIM_DISTRICT_SQL, False),
        ("dim_case", DIM_CASE_SQL, False),
        ("province_daily", facts.PROVINCE_DAILY_SQL, True),
        ("province_monthly", facts.PROVINCE_MONTHLY_SQL, True),
        ("province_yearly", facts.PROVINCE_YEARLY_SQL, True),
        ("district_monthly", facts.DISTRICT_MONTHLY_SQL, True),
        ("district_yearly", facts.DISTRICT_YEARLY_SQL, True),
    ]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows, "
        f"{'CAST(sum(total) AS DOUBLE)' if fact else 'CAST(NULL AS DOUBLE)'} AS total_sum FROM ({sql})"
        for name, sql, fact in parts
    )


# DuckDB statement of the refresh manifest over views ``case_staging`` and ``case_catalog``.
MANIFEST_SQL = _manifest_sql()
