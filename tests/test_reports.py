import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from tallystar.operators.catalog import CatalogError, check_catalog, resolve_measures, standard_catalog
from tallystar.plans import reports
from tallystar.sources.tables import read_catalog, read_staging


@pytest.fixture(scope="module")
def inputs(spark, odd):
    staging, catalog = read_staging(spark, odd), read_catalog(spark, odd)
    return staging, catalog, resolve_measures(catalog, staging.columns)


def test_measure_null_report(inputs, odd):
    staging, _, measures = inputs
    assert_same_rows(reports.measure_null_report(staging, measures), reports.MEASURE_NULL_REPORT_SQL, odd)


def test_staging_duplicates(inputs, odd):
    assert_same_rows(reports.staging_duplicates(inputs[0]), reports.STAGING_DUPLICATES_SQL, odd)


def test_dim_district_conflicts(inputs, odd):
    out = reports.dim_district_conflicts(inputs[0])
    assert out.count() > 0
    assert_same_rows(out, reports.DIM_DISTRICT_CONFLICTS_SQL, odd)


def test_district_freshness(inputs, odd):
    assert_same_rows(reports.district_freshness(inputs[0]), reports.DISTRICT_FRESHNESS_SQL, odd)


def test_district_gaps(inputs, odd):
    assert_same_rows(reports.district_gaps(inputs[0]), reports.DISTRICT_GAPS_SQL, odd)


def test_period_buckets(inputs, odd):
    assert_same_rows(reports.period_buckets(inputs[0]), reports.PERIOD_BUCKETS_SQL, odd)


def test_province_monthly_named(inputs, odd):
    staging, catalog, measures = inputs
    assert_same_rows(reports.province_monthly_named(staging, catalog, measures), reports.PROVINCE_MONTHLY_NAMED_SQL, odd)


def test_fact_grand_totals_all_equal(inputs):
    staging, _, measures = inputs
    rows = reports.fact_grand_totals(staging, measures).collect()
    assert len(rows) == 11
    for r in rows:
        values = list(r.asDict().values())[1:]
        assert len(set(values)) == 1, r


def test_approx_reporting_districts_within_bound(inputs, odd):
    out = {(r.province_id, r.month): r.districts for r in reports.approx_reporting_districts(inputs[0]).collect()}
    _, exact = duck(
        odd,
        "SELECT kode_prov, strftime(TRY_CAST(regexp_extract(tanggal, '^(\\d{4}-\\d{1,2}-\\d{1,2})', 1) AS DATE), '%Y-%m') m, "
        "count(DISTINCT kode_kab) FROM case_staging GROUP BY 1, 2",
    )
    assert len(out) == len(exact)
    for p, m, n in exact:
        est = out[(p, m)]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_approx_daily_quantiles_within_rank_bound(spark, inputs, odd):
    import math

    staging, _, measures = inputs
    got = {(r.province_id, r.case_id): r for r in reports.approx_daily_quantiles(staging, measures).collect()}
    from tallystar.plans.facts import PROVINCE_DAILY_SQL

    _, rows = duck(odd, f"SELECT province_id, case_id, list(total ORDER BY total) FROM ({PROVINCE_DAILY_SQL}) WHERE total IS NOT NULL GROUP BY 1, 2")
    assert len(got) == len(rows)
    for p, c, values in rows:
        r = got[(p, c)]
        n = len(values)
        assert r.days == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            pos = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(max(1, pos - slack), min(n, pos + slack) + 1)}
            assert v in allowed


def test_catalog_check_flags_problems(spark):
    cat = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (2, "b", "y"), (2, "b", "z"), (3, "c", "nope"), (4, "d", "X")],
        "id int, status_name string, status_detail string",
    )
    rows = sorted((r.id, r.status_detail, r.problem) for r in check_catalog(cat, ["x", "y", "z"]).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, "y", "id_conflict"), (2, "z", "id_conflict"),
                    (3, "nope", "unknown_column"), (4, "X", "unknown_column")]


def test_resolve_measures_rejects_bad_catalogs(spark):
    cols = [d for _, _, d in __import__("tallystar.operators.catalog", fromlist=["x"]).STANDARD_CATALOG]
    assert len(resolve_measures(standard_catalog(spark), cols)) == 11
    empty = spark.createDataFrame([], "id int, status_name string, status_detail string")
    with pytest.raises(CatalogError):
        resolve_measures(empty, cols)
    bad = standard_catalog(spark).withColumn("status_detail", F.lit("missing_column"))
    with pytest.raises(CatalogError):
        resolve_measures(bad, cols)


def test_catalog_check_matches_sql(inputs, odd):
    staging, catalog, _ = inputs
    assert_same_rows(check_catalog(catalog, staging.columns), reports.CATALOG_CHECK_SQL, odd)


def test_fact_grand_totals_match_sql(inputs, odd):
    staging, _, measures = inputs
    assert_same_rows(reports.fact_grand_totals(staging, measures), reports.FACT_GRAND_TOTALS_SQL, odd)


def test_revision_lag_matches_sql(inputs, odd):
    out = reports.revision_lag(inputs[0])
    assert out.count() > 0
    assert_same_rows(out, reports.REVISION_LAG_SQL, odd)


def test_small_groups_of_districts_are_counted_closely(spark):
    rows = spark.range(2000 * 15).selectExpr("CAST(id % 2000 AS STRING) AS kode_prov", "CAST(id AS STRING) AS kode_kab", "'2020-03-01' AS tanggal")
    assert reports.approx_reporting_districts(rows).where("abs(districts - 15) > 0.05 * 15").count() == 0


def test_province_trend(inputs, odd):
    staging, _, measures = inputs
    assert_same_rows(reports.province_trend(staging, measures), reports.PROVINCE_TREND_SQL, odd)
