"""What changes over time: names of districts, current records and published totals."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallystar.functions.dates import month_bucket, report_date
from tallystar.operators.catalog import Measure
from tallystar.operators.rollup import rollup_measures
from tallystar.plans.facts import DISTRICT_MONTHLY_SQL
from tallystar.plans.ingest import STAGE_FEED_SQL, STAGING_UPSERT_SQL, upsert_staging


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return names.str.normalize("NFC")


def dim_district_history(staging: DataFrame) -> DataFrame:
    """The name each district bore from which day to which: one row per version.

    Names are equal in composed form, lower case and without trailing spaces. A
    day's name is the one on most of its rows, and a version is a run of
    reported days with one name, shown in its most frequent spelling; ties go to
    the first by code point. ``valid_to`` is the day before the next version,
    NULL for the last. Rows without a code, name or readable date don't count.
    """
    named = staging.select("kode_kab", "nama_kab", report_date("tanggal").alias("day")).where("kode_kab IS NOT NULL AND nama_kab IS NOT NULL AND day IS NOT NULL")
    # A district has few names a day, so all windows below are bounded by the calendar and share one shuffle.
    spelled = named.groupBy("kode_kab", "day", "nama_kab").agg(F.count(F.lit(1)).alias("rows")).repartition("kode_kab")
    forms = spelled.withColumn("form", F.rtrim(F.lower(composed("nama_kab"))))
    counted = forms.withColumn("form_rows", F.sum("rows").over(Window.partitionBy("kode_kab", "day", "form")))
    most = Window.partitionBy("kode_kab", "day").orderBy(F.desc("form_rows"), "form")
    daily = counted.withColumn("day_form", F.first("form").over(most)).where("form = day_form")
    by_day = Window.partitionBy("kode_kab").orderBy("day")
    renamed = daily.withColumn("renamed", (F.col("form") != F.lag("form").over(by_day)).cast("int"))
    versions = renamed.withColumn("version", F.coalesce(F.sum("renamed").over(by_day), F.lit(0)))
    names = versions.groupBy("kode_kab", "version", "nama_kab").agg(F.sum("rows").alias("rows"), F.min("day").alias("since"))
    chosen = names.groupBy("kode_kab", "version").agg(
        F.min_by("nama_kab", F.struct(-F.col("rows"), "nama_kab")).alias("district_name"), F.min("since").alias("valid_from")
    )
    following = F.lead("valid_from").over(Window.partitionBy("kode_kab").orderBy("version"))
    return chosen.select(F.col("kode_kab").alias("district_id"), "district_name", "valid_from", F.date_sub(following, 1).alias("valid_to"))


def current_records(staging: DataFrame, new: DataFrame) -> DataFrame:
    """One current record per district, sub-district and day from history and a new feed.

    The record revised last stays (ties: the one that sorts last by all columns,
    NULLs lowest). Rows without a code or a readable date can't be matched; all
    of them stay, but equal ones only once. Both kinds are one aggregate, which
    combines before its shuffle, so a district with very many rows is no burden.
    """
    columns = staging.columns
    day = report_date("tanggal")
    matched = day.isNotNull() & F.col("kode_kab").isNotNull()
    row = F.struct(*columns)
    keys = (
        F.when(matched, F.struct("kode_kab", "kode_kec", day.alias("day"))).alias("same"),
        F.when(~matched, row).alias("unmatched"),
    )
    both = staging.unionByName(new.select(*[F.col(c).cast(staging.schema[c].dataType).alias(c) for c in columns]))
    latest = both.groupBy(*keys).agg(F.max(F.struct("updated_at", row.alias("row"))).alias("latest"))
    return latest.select("latest.row.*")


def fact_changes(staging: DataFrame, new: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Monthly district totals that merging ``new`` into ``staging`` adds, removes or changes.

    Applying the changes to the old fact gives the new one. A NULL total equals
    NULL only; groups with equal totals are not listed.
    """
    sides = staging.withColumn("side", F.lit("old")).unionByName(upsert_staging(staging, new).withColumn("side", F.lit("new")))
    keys = {"district_id": F.col("kode_kab"), "month": month_bucket("tanggal"), "side": F.col("side")}
    totals = rollup_measures(sides, measures, keys)
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("total"))).alias(f"{side}_total")
    has = lambda side: F.bool_or(F.col("side") == side).alias(f"in_{side}")
    compared = totals.groupBy("district_id", "month", "case_id").agg(of("old"), of("new"), has("old"), has("new"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(~F.col("old_total").eqNullSafe(F.col("new_total")), "changed")
    return compared.withColumn("change", change).where("change IS NOT NULL").select("district_id", "month", "case_id", "change", "old_total", "new_total")


DIM_DISTRICT_HISTORY_SQL = r"""
WITH named AS (
  SELECT kode_kab, nama_kab, rtrim(lower(nfc_normalize(nama_kab)), ' ') AS form,
         try_cast(regexp_extract(tanggal, '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) AS day
  FROM case_staging WHERE kode_kab IS NOT NULL AND nama_kab IS NOT NULL),
days AS (
  SELECT kode_kab, day, form FROM named WHERE day IS NOT NULL GROUP BY kode_kab, day, form
  QUALIFY row_number() OVER (PARTITION BY kode_kab, day ORDER BY count(*) DESC, form) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY kode_kab ORDER BY day) - row_number() OVER (PARTITION BY kode_kab, form ORDER BY day) AS run
  FROM days),
versions AS (SELECT kode_kab, form, run, min(day) AS valid_from FROM runs GROUP BY ALL),
names AS (
  SELECT kode_kab, form, run, nama_kab FROM runs JOIN named USING (kode_kab, day, form) GROUP BY kode_kab, form, run, nama_kab
  QUALIFY row_number() OVER (PARTITION BY kode_kab, form, run ORDER BY count(*) DESC, nama_kab) = 1)
SELECT kode_kab AS district_id, nama_kab AS district_name, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY kode_kab ORDER BY valid_from) - 1 AS DATE) AS valid_to
FROM versions JOIN names USING (kode_kab, form, run)
"""


def _current_records_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG
    from tallystar.plans.ingest import TEXT_FIELDS

    columns = [*TEXT_FIELDS, *[detail for _, _, detail in STANDARD_CATALOG], "meta_src", "updated_at"]
    last = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", *columns])
    return rf"""
WITH both_sides AS (
  SELECT *, try_cast(regexp_extract(tanggal, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}})', 1) AS DATE) AS day
  FROM (SELECT {', '.join(columns)} FROM case_staging UNION ALL SELECT {', '.join(columns)} FROM ({STAGE_FEED_SQL})))
SELECT {', '.join(columns)} FROM both_sides WHERE day IS NOT NULL AND kode_kab IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kode_kab, kode_kec, day ORDER BY {last}) = 1
UNION ALL
SELECT DISTINCT {', '.join(columns)} FROM both_sides WHERE day IS NULL OR kode_kab IS NULL
"""


CURRENT_RECORDS_SQL = _current_records_sql()

FACT_CHANGES_SQL = f"""
WITH merged AS ({STAGING_UPSERT_SQL}),
before AS ({DISTRICT_MONTHLY_SQL}),
after AS ({DISTRICT_MONTHLY_SQL.replace("case_staging", "merged")})
SELECT coalesce(b.district_id, a.district_id) AS district_id, coalesce(b.month, a.month) AS month, coalesce(b.case_id, a.case_id) AS case_id,
       CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.total AS old_total, a.total AS new_total
FROM before b FULL JOIN after a
  ON b.district_id IS NOT DISTINCT FROM a.district_id AND b.month IS NOT DISTINCT FROM a.month AND b.case_id = a.case_id
WHERE b.id IS NULL OR a.id IS NULL OR b.total IS DISTINCT FROM a.total
"""
