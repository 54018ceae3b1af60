"""The measure catalog: which staging columns are measures, and their ids.

The catalog is data, not code: its ``status_detail`` values are staging column
names, and adding a row adds a measure to every fact. It is small by nature
(one row per measure column), so it is collected once on the driver to build
column expressions; its size is checked before that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("status_detail", T.StringType()),
    ]
)

# The standard catalog of the daily case feed: id, measure group, staging column.
STANDARD_CATALOG = [
    (1, "closecontact", "closecontact_dikarantina"),
    (2, "closecontact", "closecontact_discarded"),
    (3, "closecontact", "closecontact_meninggal"),
    (4, "confirmation", "confirmation_meninggal"),
    (5, "confirmation", "confirmation_sembuh"),
    (6, "probable", "probable_diisolasi"),
    (7, "probable", "probable_discarded"),
    (8, "probable", "probable_meninggal"),
    (9, "suspect", "suspect_diisolasi"),
    (10, "suspect", "suspect_discarded"),
    (11, "suspect", "suspect_meninggal"),
]


class CatalogError(ValueError):
    """The catalog cannot drive a rollup: empty, unknown column or id conflict."""


@dataclass(frozen=True, order=True)
class Measure:
    id: int
    status_name: str
    status_detail: str


def standard_catalog(spark: SparkSession) -> DataFrame:
    """The 11-row catalog of the case feed as a DataFrame."""
    return spark.createDataFrame(STANDARD_CATALOG, CATALOG_SCHEMA)


def check_catalog(catalog: DataFrame, staging_columns: list[str]) -> DataFrame:
    """One row per catalog row with the problem that stops a refresh, or NULL.

    ``unknown_column``: status_detail is not exactly a staging column name.
    ``id_conflict``: another row has the same id but another status_detail.
    """
    spark = catalog.sparkSession
    columns = spark.createDataFrame([(c,) for c in staging_columns], "status_detail string")
    known = columns.withColumn("_known", F.lit(True))
    details_per_id = F.size(F.collect_set("status_detail").over(Window.partitionBy("id")))
    checked = (
        catalog.select("id", "status_name", "status_detail")
        .join(F.broadcast(known), "status_detail", "left")
        .withColumn("_details", details_per_id)
    )
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_column"))
        .when(F.col("_details") > 1, F.lit("id_conflict"))
        .otherwise(F.lit(None).cast("string"))
    )
    return checked.select("id", "status_name", "status_detail", problem.alias("problem"))


def resolve_measures(catalog: DataFrame, staging_columns: list[str]) -> list[Measure]:
    """Validate the catalog and return its distinct rows, sorted by id.

    Raises :class:`CatalogError` when the catalog is empty, names a column the
    staging table lacks, or gives one id two different columns.
    """
    rows = catalog.select("id", "status_name", "status_detail").distinct().collect()
    if not rows:
        raise CatalogError("the measure catalog is empty")
    known = set(staging_columns)
    unknown = sorted({r.status_detail for r in rows if r.status_detail not in known}, key=str)
    if unknown:
        raise CatalogError(f"catalog names columns missing from staging: {unknown}")
    details_by_id: dict[int, set[str]] = {}
    for r in rows:
        details_by_id.setdefault(r.id, set()).add(r.status_detail)
    conflicts = sorted(i for i, d in details_by_id.items() if len(d) > 1)
    if conflicts:
        raise CatalogError(f"catalog ids name more than one column: {conflicts}")
    if any(r.id is None for r in rows):
        raise CatalogError("catalog has a NULL id")
    return sorted(Measure(r.id, r.status_name, r.status_detail) for r in rows)


def catalog_measures(catalog: DataFrame) -> list[Measure]:
    """Validate a catalog on its own (not empty, no id naming two columns).

    Used where the catalog defines the staging columns rather than being
    checked against an existing staging table, as when typing feed records.
    """
    details = [r.status_detail for r in catalog.select("status_detail").distinct().collect()]
    return resolve_measures(catalog, [d for d in details if d is not None])
