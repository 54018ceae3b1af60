"""Dimension extraction and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Distinct tuples of the source columns, renamed to warehouse names.

    ``mapping`` is ``{source column: output column}`` in output order. Tuples
    compare exactly (case, spaces and Unicode form matter) and NULL equals
    NULL, so a renamed code yields one row per name: the result has no key on
    the code alone. Plans as a partial distinct, one shuffle, final distinct.
    """
    return df.select(*[F.col(f"`{s}`").alias(o) for s, o in mapping.items()]).distinct()


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL ``UNION``: positional union of all frames, then distinct."""
    if not frames:
        raise ValueError("union_distinct needs at least one frame")
    return reduce(DataFrame.union, frames).distinct()


PROVINCE_MAPPING = {"kode_prov": "province_id", "nama_prov": "province_name"}
DISTRICT_MAPPING = {"kode_kab": "district_id", "kode_prov": "province_id", "nama_kab": "district_name"}


def dim_province(staging: DataFrame) -> DataFrame:
    return dimension(staging, PROVINCE_MAPPING)


def dim_district(staging: DataFrame) -> DataFrame:
    return dimension(staging, DISTRICT_MAPPING)


def dim_case(catalog: DataFrame) -> DataFrame:
    """A straight copy of the measure catalog, repeats kept."""
    return catalog.select(F.col("id").cast("int"), F.col("status_name").cast("string"), F.col("status_detail").cast("string"))


# DuckDB statements of the dimensions over views ``case_staging`` and ``case_catalog``.
DIM_PROVINCE_SQL = "SELECT DISTINCT kode_prov AS province_id, nama_prov AS province_name FROM case_staging"
DIM_DISTRICT_SQL = (
    "SELECT DISTINCT kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name FROM case_staging"
)
DIM_CASE_SQL = "SELECT id, status_name, status_detail FROM case_catalog"
