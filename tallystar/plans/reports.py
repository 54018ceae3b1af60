"""Data-quality and reporting queries over staging and the facts.

They answer the questions a feed operator asks before trusting a refresh:
which measures stopped arriving, which rows are repeated, which district codes
carry several names, whether every fact adds up to staging, which districts
went quiet or skipped days, and how report dates parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.config import materialize
from tallystar.functions.dates import month_bucket, report_date, year_bucket
from tallystar.operators.catalog import Measure
from tallystar.operators.keys import null_safe_join
from tallystar.operators.rollup import aggregate_measures, rollup_measures, unpivot_measures
from tallystar.plans.facts import PROVINCE_DAILY_PARSED_SQL, WAREHOUSE_FACTS, all_grain_rollup, build_fact


def _catalog_frame(spark, measures: Sequence[Measure]) -> DataFrame:
    rows = sorted({(m.id, m.status_detail) for m in measures})
    return spark.createDataFrame(rows, "case_id int, status_detail string")


def measure_null_report(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Per measure: staging rows, rows carrying a value, and whether none do.

    One scan computes every count; a measure with ``all_null`` is one the feed
    has stopped sending.
    """
    details = sorted({m.status_detail for m in measures})
    alias = {d: f"__n{i}" for i, d in enumerate(details)}
    counts = staging.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{d}`")).alias(alias[d]) for d in details])
    long = counts.unpivot(["rows"], [F.col(alias[d]).alias(d) for d in details], "status_detail", "non_null")
    cat = _catalog_frame(staging.sparkSession, measures)
    out = cat.join(F.broadcast(long), "status_detail")
    return out.select(
        "case_id",
        "status_detail",
        F.col("rows").cast("long").alias("rows"),
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("non_null") == 0).alias("all_null"),
    )


DUPLICATE_KEY_COLUMNS = ("tanggal", "kode_prov", "kode_kab", "kode_kec", "updated_at", "confirmation_sembuh")


def staging_duplicates(staging: DataFrame) -> DataFrame:
    """Staging rows that occur two or more times (all columns equal, NULL = NULL)."""
    counted = staging.groupBy(*[F.col(f"`{c}`") for c in staging.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*DUPLICATE_KEY_COLUMNS, "copies")


def dim_district_conflicts(staging: DataFrame) -> DataFrame:
    """District codes seen under several names or provinces."""
    tuples = staging.select("kode_kab", "nama_kab", "kode_prov").distinct()
    per = tuples.groupBy("kode_kab").agg(
        F.count_distinct("nama_kab").alias("names"), F.count_distinct("kode_prov").alias("provinces")
    )
    return per.where((F.col("names") > 1) | (F.col("provinces") > 1)).select(
        F.col("kode_kab").alias("district_id"), F.col("names").cast("long"), F.col("provinces").cast("long")
    )


def fact_grand_totals(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Per measure: grand total of staging and of each of the five facts.

    The facts come from one shared pass (:func:`all_grain_rollup`); in a
    correct warehouse all six values of a row are equal.
    """
    details = sorted({m.status_detail for m in measures})
    alias = {d: f"__t{i}" for i, d in enumerate(details)}
    totals = staging.agg(*[F.sum(F.col(f"`{d}`")).cast("double").alias(alias[d]) for d in details])
    staged = totals.unpivot([], [F.col(alias[d]).alias(d) for d in details], "status_detail", "staging_total")
    cat = _catalog_frame(staging.sparkSession, measures)
    base = cat.join(F.broadcast(staged), "status_detail").select("case_id", "staging_total")
    names = [s.name for s in WAREHOUSE_FACTS]
    per_fact = (
        all_grain_rollup(staging, measures)
        .groupBy("case_id")
        .pivot("grain", names)
        .agg(F.sum("total"))
    )
    out = base.join(per_fact, "case_id", "left")
    return out.select("case_id", "staging_total", *[F.col(n).cast("double").alias(f"{n}_total") for n in names])


def district_freshness(staging: DataFrame) -> DataFrame:
    """Per district: latest parsed report day, latest revision time, row count."""
    return staging.groupBy(F.col("kode_kab").alias("district_id")).agg(
        F.max(report_date("tanggal")).alias("last_date"),
        F.max("updated_at").alias("last_update"),
        F.count(F.lit(1)).alias("rows"),
    )


def district_gaps(staging: DataFrame) -> DataFrame:
    """Calendar days between a district's first and last report with no report.

    Works on the distinct reported days per district (at most one row per
    district and day, whatever the raw row count), pairs each day with the
    next reported one, and expands only the missing days between them.
    """
    days = (
        staging.select(F.col("kode_kab").alias("district_id"), report_date("tanggal").alias("d"))
        .where(F.col("district_id").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    nxt = days.withColumn("n", F.lead("d").over(Window.partitionBy("district_id").orderBy("d")))
    gaps = nxt.where(F.datediff("n", "d") > 1)
    missing = gaps.select(
        "district_id", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("n", 1))).alias("date")
    )
    return missing


def revision_lag(staging: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per district: how long after the report date its rows were last revised.

    Over rows with both a parseable report date and an ``updated_at``:
    ``rows`` counts them, ``max_lag_days`` is the largest gap in whole days
    between the report date and the revision date, ``late_rows`` the rows
    revised more than ``late_after_days`` days late and ``late_share`` their
    fraction. A daily merge must rewrite at least the window that catches
    these late revisions.
    """
    lag = F.datediff(F.to_date("updated_at"), report_date("tanggal"))
    rows = staging.select(F.col("kode_kab").alias("district_id"), lag.alias("lag")).where(F.col("lag").isNotNull())
    agg = rows.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > late_after_days, True)).alias("late_rows"),
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def period_buckets(staging: DataFrame) -> DataFrame:
    """Each distinct report-date text with its parsed date, month, year and row count."""
    counted = staging.groupBy("tanggal").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "tanggal",
        report_date("tanggal").alias("date"),
        month_bucket("tanggal").alias("month"),
        year_bucket("tanggal").alias("year"),
        "rows",
    )


def approx_reporting_districts(staging: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reporting districts per province and month.

    Sketches merge map-side, so the cost stays one small shuffle whatever the
    number of rows per district. Small groups are counted nearly exactly.
    """
    return staging.groupBy(F.col("kode_prov").alias("province_id"), month_bucket("tanggal").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("kode_kab", log2_buckets)), F.lit(0)).cast("double").alias("districts")
    )


def approx_daily_quantiles(staging: DataFrame, measures: Sequence[Measure], accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of province daily totals per measure.

    Uses the Greenwald-Khanna sketch of ``percentile_approx``; rank error is at
    most ``n / accuracy``, and each result is one of the group's values.
    """
    keys = {"province_id": F.col("kode_prov"), "date": F.col("tanggal")}
    daily = rollup_measures(staging, measures, keys).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.95], accuracy)
    agg = daily.groupBy("province_id", "case_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return agg.select(
        "province_id", "case_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def province_monthly_named(staging: DataFrame, catalog: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Province monthly fact with province and measure names from the dimensions.

    A province code with several names repeats its fact rows, one per name.
    """
    from tallystar.operators.dimensions import dim_case, dim_province
    from tallystar.plans.facts import PROVINCE_MONTHLY

    fact = build_fact(staging, measures, PROVINCE_MONTHLY)
    provinces = dim_province(staging)
    named = null_safe_join(fact, provinces, ["province_id"])
    cases = dim_case(catalog).select(
        F.col("id").cast("string").alias("__cid"), "status_name", "status_detail"
    )
    out = named.join(cases, F.col("case_id").cast("string").eqNullSafe(F.col("__cid")))
    return out.select(
        "id", "province_id", "province_name", "case_id", "status_name", "status_detail", "month", "total"
    )


# DuckDB statements of the reports over views ``case_staging`` and
# ``case_catalog``, used as independent checks.
def _null_counts_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    arms = " ".join(f"WHEN '{d}' THEN (SELECT count({d}) FROM case_staging)" for _, _, d in STANDARD_CATALOG)
    return f"""
SELECT CAST(c.id AS INTEGER) AS case_id, c.status_detail,
       (SELECT count(*) FROM case_staging) AS rows,
       CASE c.status_detail {arms} END AS non_null,
       (CASE c.status_detail {arms} END) = 0 AS all_null
FROM (SELECT DISTINCT id, status_detail FROM case_catalog) c
"""


MEASURE_NULL_REPORT_SQL = _null_counts_sql()

STAGING_DUPLICATES_SQL = """
SELECT tanggal, kode_prov, kode_kab, kode_kec, updated_at, confirmation_sembuh, copies
FROM (SELECT *, count(*) AS copies FROM case_staging GROUP BY ALL) WHERE copies >= 2
"""

DIM_DISTRICT_CONFLICTS_SQL = """
SELECT kode_kab AS district_id, count(DISTINCT nama_kab) AS names, count(DISTINCT kode_prov) AS provinces
FROM case_staging GROUP BY kode_kab
HAVING count(DISTINCT nama_kab) > 1 OR count(DISTINCT kode_prov) > 1
"""

SQL_DATE = r"TRY_CAST(regexp_extract(tanggal, '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE)"

DISTRICT_FRESHNESS_SQL = f"""
SELECT kode_kab AS district_id, max({SQL_DATE}) AS last_date, max(updated_at) AS last_update, count(*) AS rows
FROM case_staging GROUP BY kode_kab
"""

DISTRICT_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT kode_kab AS district_id, {SQL_DATE} AS d FROM case_staging
              WHERE kode_kab IS NOT NULL AND {SQL_DATE} IS NOT NULL),
span AS (SELECT district_id, min(d) AS lo, max(d) AS hi FROM days GROUP BY 1),
every AS (SELECT district_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT e.district_id, e.date FROM every e
WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.district_id = e.district_id AND x.d = e.date)
"""

PERIOD_BUCKETS_SQL = f"""
SELECT tanggal, {SQL_DATE} AS date, strftime({SQL_DATE}, '%Y-%m') AS month, strftime({SQL_DATE}, '%Y') AS year,
       count(*) AS rows
FROM case_staging GROUP BY tanggal
"""

def _named_sql() -> str:
    from tallystar.plans.facts import PROVINCE_MONTHLY_SQL

    return f"""
SELECT f.id, f.province_id, p.province_name, f.case_id, c.status_name, c.status_detail, f.month, f.total
FROM ({PROVINCE_MONTHLY_SQL}) f
JOIN (SELECT DISTINCT kode_prov AS province_id, nama_prov AS province_name FROM case_staging) p
  ON f.province_id IS NOT DISTINCT FROM p.province_id
JOIN case_catalog c ON CAST(f.case_id AS VARCHAR) = CAST(c.id AS VARCHAR)
"""


PROVINCE_MONTHLY_NAMED_SQL = _named_sql()

CATALOG_CHECK_SQL = """
SELECT c.id, c.status_name, c.status_detail,
  CASE WHEN c.status_detail NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'case_staging')
            THEN 'unknown_column'
       WHEN (SELECT count(DISTINCT x.status_detail) FROM case_catalog x WHERE x.id = c.id) > 1 THEN 'id_conflict'
  END AS problem
FROM case_catalog c
"""


def _grand_totals_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG
    from tallystar.plans import facts

    arms = " ".join(f"WHEN '{d}' THEN (SELECT CAST(sum({d}) AS DOUBLE) FROM case_staging)" for _, _, d in STANDARD_CATALOG)
    names = ["province_daily", "province_monthly", "province_yearly", "district_monthly", "district_yearly"]
    sqls = [facts.PROVINCE_DAILY_SQL, facts.PROVINCE_MONTHLY_SQL, facts.PROVINCE_YEARLY_SQL, facts.DISTRICT_MONTHLY_SQL, facts.DISTRICT_YEARLY_SQL]
    cols = ", ".join(f"(SELECT sum(total) FROM ({sql}) f WHERE f.case_id = c.id) AS {n}_total" for n, sql in zip(names, sqls))
    return f"""
SELECT CAST(c.id AS INTEGER) AS case_id, CASE c.status_detail {arms} END AS staging_total, {cols}
FROM (SELECT DISTINCT id, status_detail FROM case_catalog) c
"""


FACT_GRAND_TOTALS_SQL = _grand_totals_sql()

REVISION_LAG_SQL = f"""
SELECT kode_kab AS district_id, count(*) AS rows, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 7) AS late_rows, count(*) FILTER (WHERE lag > 7) / count(*) AS late_share
FROM (SELECT kode_kab, CAST(updated_at AS DATE) - {SQL_DATE} AS lag FROM case_staging)
WHERE lag IS NOT NULL GROUP BY kode_kab
"""


def province_trend(staging: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Daily total, seven-day average and running total per province, measure and calendar day.

    Every day from a province's first to its last report has a row; a day
    without a report has no total and does not count in the average.
    """
    dated = staging.withColumn("date", report_date("tanggal")).where("date is not null")
    wide = materialize(aggregate_measures(dated, measures, {"province_id": F.col("kode_prov"), "date": F.col("date")}), "province_days")
    span = wide.groupBy("province_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("province_id", F.explode(F.sequence("first", "last")).alias("date"))
    totals = unpivot_measures(null_safe_join(days, wide, ["province_id", "date"], "left"), measures, ["province_id", "date"])
    so_far = Window.partitionBy("province_id", "case_id").orderBy("date")
    return totals.select(
        "province_id",
        "case_id",
        "date",
        "total",
        F.avg("total").over(so_far.rowsBetween(-6, 0)).alias("avg_7d"),
        F.sum("total").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
    )


# DuckDB statement of the trend over views ``case_staging`` and ``case_catalog``.
PROVINCE_TREND_SQL = f"""
WITH daily AS (SELECT * FROM ({PROVINCE_DAILY_PARSED_SQL}) WHERE date IS NOT NULL),
span AS (SELECT province_id, case_id, min(date) AS first, max(date) AS last FROM daily GROUP BY ALL),
days AS (SELECT province_id, case_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.province_id, d.case_id, d.date, t.total,
       avg(t.total) OVER (so_far ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       sum(t.total) OVER (so_far ROWS UNBOUNDED PRECEDING) AS running_total
FROM days d LEFT JOIN daily t ON d.province_id IS NOT DISTINCT FROM t.province_id AND d.case_id = t.case_id AND d.date = t.date
WINDOW so_far AS (PARTITION BY d.province_id, d.case_id ORDER BY d.date)
"""
