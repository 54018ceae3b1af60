"""The warehouse facts: catalog rollups of staging by geography and period.

Each fact is one preset of :func:`tallystar.operators.rollup.rollup_with_ids`:
a geography column of staging, a period grain and the output names. All facts
share the declared layout ``id bigint, <geo> string, case_id int, <period>
string, total double``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.functions.dates import DATE_FORMATS, GRAINS, period, report_date, year_bucket
from tallystar.functions.text import without_accents
from tallystar.operators.catalog import Measure
from tallystar.operators.conform import conform
from tallystar.operators.rollup import (
    aggregate_groupings,
    aggregate_measures,
    measure_columns,
    number_groups,
    rollup_measures,
    rollup_with_ids,
    unpivot_measures,
)


@dataclass(frozen=True)
class FactSpec:
    """How one fact groups staging."""

    name: str
    geo_source: str  # staging column holding the geography code
    geo_name: str  # output name of that code
    grain: str  # date (raw text), month or year

    @property
    def period_name(self) -> str:
        return self.grain

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField(self.geo_name, T.StringType()),
                T.StructField("case_id", T.IntegerType()),
                T.StructField(self.period_name, T.StringType()),
                T.StructField("total", T.DoubleType()),
            ]
        )


PROVINCE_DAILY = FactSpec("province_daily", "kode_prov", "province_id", "date")
PROVINCE_MONTHLY = FactSpec("province_monthly", "kode_prov", "province_id", "month")
PROVINCE_YEARLY = FactSpec("province_yearly", "kode_prov", "province_id", "year")
DISTRICT_MONTHLY = FactSpec("district_monthly", "kode_kab", "district_id", "month")
DISTRICT_YEARLY = FactSpec("district_yearly", "kode_kab", "district_id", "year")
DISTRICT_DAILY = FactSpec("district_daily", "kode_kab", "district_id", "date")

# The five facts the warehouse publishes, in publishing order.
WAREHOUSE_FACTS = (PROVINCE_DAILY, PROVINCE_MONTHLY, PROVINCE_YEARLY, DISTRICT_MONTHLY, DISTRICT_YEARLY)
FACTS = {f.name: f for f in (*WAREHOUSE_FACTS, DISTRICT_DAILY)}


# The part of rows whose date gives no year or month.
UNPARSED = "unparsed"


def fact_part(spec: FactSpec) -> Column:
    """The year a fact row belongs to, by which its table is kept in parts."""
    year = year_bucket(spec.period_name) if spec.grain == "date" else F.substring(spec.period_name, 1, 4)
    return F.coalesce(year, F.lit(UNPARSED))


def build_fact(staging: DataFrame, measures: Sequence[Measure], spec: FactSpec) -> DataFrame:
    """One fact in its declared column order and types."""
    keys = {
        spec.geo_name: F.col(spec.geo_source).cast("string"),
        spec.period_name: period(F.col("tanggal").cast("string"), spec.grain),
    }
    long = rollup_with_ids(staging, measures, keys)
    return conform(long, spec.schema)


SUB_DISTRICT_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("district_id", T.StringType()),
        T.StructField("sub_district_id", T.StringType()),
        T.StructField("case_id", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def sub_district_monthly(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Monthly totals per sub-district, for districts that report below district level."""
    rows = staging.where(F.col("kode_kec").isNotNull())
    keys = {
        "district_id": F.col("kode_kab"),
        "sub_district_id": F.col("kode_kec"),
        "month": period("tanggal", "month"),
    }
    return conform(rollup_with_ids(rows, measures, keys), SUB_DISTRICT_MONTHLY_SCHEMA)


def province_daily_parsed(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Daily province totals on the parsed date, so spellings of one day merge."""
    keys = {"province_id": F.col("kode_prov"), "date": report_date("tanggal")}
    long = rollup_measures(staging, measures, keys)
    return long.select("province_id", "date", "case_id", "total")


def status_group_monthly(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Monthly province totals per measure group (status_name), summing its measures.

    A column listed under two ids of one group counts twice, like the facts
    it summarises. NULL only when every summed value is NULL. Each group's
    total is an expression over the one wide aggregate, so the plan has a
    single shuffle and an Expand over the group names, no join.
    """
    keys = {"province_id": F.col("kode_prov"), "month": period("tanggal", "month")}
    wide = aggregate_measures(staging, measures, keys)
    _, aliases = measure_columns(measures)
    members: dict[str, list[str]] = {}
    for m in sorted({(m.id, m.status_name, m.status_detail) for m in measures}):
        members.setdefault(m[1], []).append(aliases[m[2]])

    def group_total(columns: list[str]) -> Column:
        present = F.greatest(*[F.col(c).isNotNull() for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNotNull()
        added = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns[1:]), F.coalesce(F.col(columns[0]), F.lit(0)))
        return F.when(present, added).cast("double")

    values = [group_total(cols).alias(name) for name, cols in sorted(members.items())]
    return wide.unpivot(["province_id", "month"], values, "status_name", "total")


ALL_GRAIN_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("geo_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("case_id", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def grouping_keys(formats: Sequence[str] = ()) -> dict[str, Column]:
    """Every key of the warehouse tables: codes and names of staging, and the period at each grain."""
    codes = {name: F.col(name).cast("string") for name in ("kode_prov", "nama_prov", "kode_kab", "nama_kab")}
    return codes | {grain: period(F.col("tanggal").cast("string"), grain, formats) for grain in GRAINS}


def _all_grains(staging: DataFrame, measures: Sequence[Measure], specs: Sequence[FactSpec], formats: Sequence[str] = ()) -> DataFrame:
    """The sums of all facts from one pass over staging, keyed by ``ALL_GRAIN_KEYS``."""
    groupings = {spec.name: (spec.geo_source, spec.grain) for spec in specs}
    used = {name: key for name, key in grouping_keys(formats).items() if any(name in keys for keys in groupings.values())}
    wide = aggregate_groupings(staging, measures, used, groupings)
    # A row has one geography and one period; its other keys are NULL.
    first = lambda names: F.coalesce(F.lit(None).cast("string"), *names)
    geo_id, when = first([name for name in used if name not in GRAINS]), first([name for name in used if name in GRAINS])
    return wide.select(F.col("grouping").alias("grain"), geo_id.alias("geo_id"), when.alias("period"), *measure_columns(measures)[1].values())


ALL_GRAIN_KEYS = ("grain", "geo_id", "period")


def all_grain_rollup(staging: DataFrame, measures: Sequence[Measure], specs: Sequence[FactSpec] = WAREHOUSE_FACTS) -> DataFrame:
    """All facts from one pass over staging, tagged by grain, without ids."""
    return conform(unpivot_measures(_all_grains(staging, measures, specs), measures, ALL_GRAIN_KEYS), ALL_GRAIN_SCHEMA)


def facts_any_spelling(staging: DataFrame, measures: Sequence[Measure], specs: Sequence[FactSpec] = WAREHOUSE_FACTS) -> DataFrame:
    """All facts with one group per real geography and period, however codes and dates are spelled.

    Codes are one when they differ only in case, accents or trailing spaces.
    ``geo_id`` is the spelling of a code that comes first by code point. Exact
    spellings are summed first, so only their totals are merged.
    """
    exact = _all_grains(staging, measures, specs, tuple(DATE_FORMATS))
    sums = [F.sum(name).alias(name) for name in measure_columns(measures)[1].values()]
    merged = exact.groupBy("grain", F.rtrim(F.lower(without_accents("geo_id"))).alias("code"), "period").agg(F.min("geo_id").alias("geo_id"), *sums)
    named = merged.withColumn("geo_id", F.min("geo_id").over(Window.partitionBy("grain", "code"))).drop("code")
    return conform(unpivot_measures(named, measures, ALL_GRAIN_KEYS), ALL_GRAIN_SCHEMA)


def fact_from_groupings(groupings: DataFrame, measures: Sequence[Measure], spec: FactSpec) -> DataFrame:
    """One fact from an aggregate that holds it under its name."""
    sums = measure_columns(measures)[1].values()
    wide = groupings.where(F.col("grouping") == spec.name).select(
        F.col(spec.geo_source).alias(spec.geo_name), F.col(spec.grain).alias(spec.period_name), *sums
    )
    return conform(number_groups(wide, measures, [spec.geo_name, spec.period_name]), spec.schema)


# DuckDB statements of the facts over views ``case_staging`` and
# ``case_catalog``, used as independent checks of the rollup: one branch per
# measure column, joined by UNION ALL and then to the catalog on the column
# name, then plain GROUP BY.
def _measure_rows(keys: str, where: str = "") -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    return " UNION ALL ".join(
        f"SELECT {keys}, '{d}' AS status_detail, s.{d} AS v FROM case_staging s {where}" for _, _, d in STANDARD_CATALOG
    )


def _long(keys: str, where: str = "", catalog_columns: str = "id, status_detail") -> str:
    return (
        f"SELECT m.*, c.* EXCLUDE (status_detail) FROM ({_measure_rows(keys, where)}) m "
        f"JOIN (SELECT DISTINCT {catalog_columns} FROM case_catalog) c ON m.status_detail = c.status_detail"
    )


SQL_PARSED_DATE = r"TRY_CAST(regexp_extract(s.tanggal, '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)"
SQL_PERIOD = {
    "date": "s.tanggal",
    "month": f"strftime({SQL_PARSED_DATE}, '%Y-%m')",
    "year": f"strftime({SQL_PARSED_DATE}, '%Y')",
}


def _fact_sql(geo_source: str, geo_name: str, grain: str) -> str:
    return f"""
WITH long AS ({_long(f"s.{geo_source} AS geo, {SQL_PERIOD[grain]} AS bucket")})
SELECT CAST(row_number() OVER (ORDER BY geo NULLS FIRST, bucket NULLS FIRST, id) AS BIGINT) AS id,
       geo AS {geo_name}, CAST(id AS INTEGER) AS case_id, bucket AS "{grain}",
       CAST(SUM(v) AS DOUBLE) AS total
FROM long GROUP BY geo, bucket, long.id
"""


PROVINCE_DAILY_SQL = _fact_sql("kode_prov", "province_id", "date")
PROVINCE_MONTHLY_SQL = _fact_sql("kode_prov", "province_id", "month")
PROVINCE_YEARLY_SQL = _fact_sql("kode_prov", "province_id", "year")
DISTRICT_MONTHLY_SQL = _fact_sql("kode_kab", "district_id", "month")
DISTRICT_YEARLY_SQL = _fact_sql("kode_kab", "district_id", "year")
DISTRICT_DAILY_SQL = _fact_sql("kode_kab", "district_id", "date")

SUB_DISTRICT_MONTHLY_SQL = f"""
WITH long AS ({_long(f"s.kode_kab AS d, s.kode_kec AS k, {SQL_PERIOD['month']} AS bucket", "WHERE s.kode_kec IS NOT NULL")})
SELECT CAST(row_number() OVER (ORDER BY d NULLS FIRST, k NULLS FIRST, bucket NULLS FIRST, id) AS BIGINT) AS id,
       d AS district_id, k AS sub_district_id, CAST(id AS INTEGER) AS case_id, bucket AS month,
       CAST(SUM(v) AS DOUBLE) AS total
FROM long GROUP BY d, k, bucket, long.id
"""

PROVINCE_DAILY_PARSED_SQL = f"""
SELECT province_id, date, CAST(id AS INTEGER) AS case_id, CAST(SUM(v) AS DOUBLE) AS total
FROM ({_long(f"s.kode_prov AS province_id, {SQL_PARSED_DATE} AS date")})
GROUP BY province_id, date, id
"""

STATUS_GROUP_MONTHLY_SQL = f"""
SELECT province_id, month, status_name, CAST(SUM(v) AS DOUBLE) AS total
FROM ({_long(f"s.kode_prov AS province_id, {SQL_PERIOD['month']} AS month", catalog_columns="id, status_name, status_detail")})
GROUP BY province_id, month, status_name
"""

ALL_GRAIN_ROLLUP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS grain, {geo} AS geo_id, \"{grain}\" AS period, case_id, total FROM ({sql})"
    for name, geo, grain, sql in [
        ("province_daily", "province_id", "date", PROVINCE_DAILY_SQL),
        ("province_monthly", "province_id", "month", PROVINCE_MONTHLY_SQL),
        ("province_yearly", "province_id", "year", PROVINCE_YEARLY_SQL),
        ("district_monthly", "district_id", "month", DISTRICT_MONTHLY_SQL),
        ("district_yearly", "district_id", "year", DISTRICT_YEARLY_SQL),
    ]
)

# The streamed facts hold the same totals, without ids.
STREAM_PROVINCE_DAILY_SQL = f"SELECT province_id, case_id, date, total FROM ({PROVINCE_DAILY_SQL})"
STREAM_DISTRICT_MONTHLY_SQL = f"SELECT district_id, case_id, month, total FROM ({DISTRICT_MONTHLY_SQL})"

# The same five facts with codes and dates of any spelling merged.
FACTS_ANY_SPELLING_SQL = r"""
WITH spelled AS (
  SELECT *,
         rtrim(lower(strip_accents(kode_prov)), ' ') AS prov,
         rtrim(lower(strip_accents(kode_kab)), ' ') AS kab,
         coalesce(
           try_cast(regexp_extract(tanggal, '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE),
           try_cast(replace(regexp_extract(tanggal, '^(\d{4}/\d{1,2}/\d{1,2})(\D|$)', 1), '/', '-') AS DATE),
           try_cast(regexp_replace(regexp_extract(tanggal, '^(\d{8})(\D|$)', 1), '(....)(..)(..)', '\1-\2-\3') AS DATE),
           try_cast(regexp_replace(regexp_extract(tanggal, '^(\d{1,2}-\d{1,2}-\d{4})(\D|$)', 1), '(\d+)-(\d+)-(\d+)', '\3-\2-\1') AS DATE)
         ) AS day
  FROM case_staging
), named AS (
  SELECT *, min(kode_prov) OVER (PARTITION BY prov) AS prov_id, min(kode_kab) OVER (PARTITION BY kab) AS kab_id FROM spelled
), long AS (
  FROM named UNPIVOT INCLUDE NULLS (n FOR detail IN (COLUMNS('^(closecontact|confirmation|probable|suspect)_')))
), grouped AS (
  SELECT 'province_daily' AS grain, prov_id AS geo_id, strftime(day, '%Y-%m-%d') AS period, detail, n FROM long
  UNION ALL SELECT 'province_monthly', prov_id, strftime(day, '%Y-%m'), detail, n FROM long
  UNION ALL SELECT 'province_yearly', prov_id, strftime(day, '%Y'), detail, n FROM long
  UNION ALL SELECT 'district_monthly', kab_id, strftime(day, '%Y-%m'), detail, n FROM long
  UNION ALL SELECT 'district_yearly', kab_id, strftime(day, '%Y'), detail, n FROM long
)
SELECT grain, geo_id, period, id AS case_id, CAST(sum(n) AS DOUBLE) AS total
FROM grouped JOIN case_catalog ON detail = status_detail
GROUP BY ALL
"""
