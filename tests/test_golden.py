"""Hand-computed rows: NULL measures, zero totals, repeats, renames, bad dates."""

import pytest
from pyspark.sql import functions as F

from tallystar.operators.catalog import STANDARD_CATALOG, resolve_measures, standard_catalog
from tallystar.operators.dimensions import dim_district, dim_province
from tallystar.plans import facts

M4, M5 = "confirmation_meninggal", "confirmation_sembuh"
# Made-up staging rows for the test; the other nine measures are 0.
GOLDEN = [
    ("2020-12-30", "32", "Prov A", "3201", "Kab A", 1, 10),
    ("2020-12-31", "32", "Prov A", "3201", "Kab A", 2, 20),
    ("2020-12-31", "32", "Prov A", "3273", "Kota B", None, 5),
    ("2021-01-01", "32", "Prov A", "3201", "Kab A", 0, 7),
    ("2021-01-01", "32", "Prov A", "3201", "Kab A", 0, 7),
    ("2021-02-01", "32", "Prov A", "3273", "Kota B Baru", 3, -2),
    ("not-a-date", "33", "Prov C", "3301", "Kab C", 1, 1),
    (None, "33", "Prov C", "3301", "Kab C", 4, None),
]

EXPECTED = {
    "province_daily": {
        ("32", "2020-12-30"): (1, 10), ("32", "2020-12-31"): (2, 25), ("32", "2021-01-01"): (0, 14),
        ("32", "2021-02-01"): (3, -2), ("33", None): (4, None), ("33", "not-a-date"): (1, 1),
    },
    "province_monthly": {("32", "2020-12"): (3, 35), ("32", "2021-01"): (0, 14), ("32", "2021-02"): (3, -2), ("33", None): (5, 1)},
    "province_yearly": {("32", "2020"): (3, 35), ("32", "2021"): (3, 12), ("33", None): (5, 1)},
    "district_monthly": {
        ("3201", "2020-12"): (3, 30), ("3201", "2021-01"): (0, 14), ("3273", "2020-12"): (None, 5),
        ("3273", "2021-02"): (3, -2), ("3301", None): (5, 1),
    },
    "district_yearly": {
        ("3201", "2020"): (3, 30), ("3201", "2021"): (0, 14), ("3273", "2020"): (None, 5),
        ("3273", "2021"): (3, -2), ("3301", None): (5, 1),
    },
}


@pytest.fixture(scope="module")
def golden(spark):
    others = [d for _, _, d in STANDARD_CATALOG if d not in (M4, M5)]
    schema = "tanggal string, kode_prov string, nama_prov string, kode_kab string, nama_kab string, m4 long, m5 long"
    df = spark.createDataFrame(GOLDEN, schema).withColumnsRenamed({"m4": M4, "m5": M5})
    return df.select("*", *[F.lit(0).cast("long").alias(d) for d in others])


@pytest.mark.parametrize("spec", facts.WAREHOUSE_FACTS, ids=[f.name for f in facts.WAREHOUSE_FACTS])
def test_golden_fact_rows(spark, golden, spec):
    measures = resolve_measures(standard_catalog(spark), golden.columns)
    rows = facts.build_fact(golden, measures, spec).collect()
    expected = EXPECTED[spec.name]
    assert len(rows) == 11 * len(expected)
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    got = {}
    for r in rows:
        key = (r[spec.geo_name], r[spec.period_name])
        got.setdefault(key, {})[r.case_id] = r.total
        if r.case_id not in (4, 5):
            assert r.total == 0
    assert set(got) == set(expected)
    for key, (t4, t5) in expected.items():
        assert got[key][4] == (None if t4 is None else float(t4))
        assert got[key][5] == (None if t5 is None else float(t5))


def test_golden_ids_follow_key_order_nulls_first(spark, golden):
    measures = resolve_measures(standard_catalog(spark), golden.columns)
    rows = facts.build_fact(golden, measures, facts.PROVINCE_DAILY).orderBy("id").collect()
    keys = [(r.province_id, r.date, r.case_id) for r in rows]
    ordered = sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or "", k[2]))
    assert keys == ordered
    assert rows[0].province_id == "32" and rows[-1].date == "not-a-date"


def test_golden_dimensions(golden):
    assert dim_province(golden).count() == 2
    assert dim_district(golden).count() == 4


def test_repartitioning_changes_nothing(spark, golden):
    measures = resolve_measures(standard_catalog(spark), golden.columns)
    a = sorted(map(tuple, facts.build_fact(golden, measures, facts.DISTRICT_MONTHLY).collect()), key=repr)
    b = sorted(map(tuple, facts.build_fact(golden.repartition(5), measures, facts.DISTRICT_MONTHLY).collect()), key=repr)
    assert a == b


def test_rollup_plan_has_one_scan_no_python(spark, sf001):
    from tallystar.operators.rollup import rollup_measures
    from tallystar.sources.tables import read_catalog, read_staging

    staging = read_staging(spark, sf001)
    measures = resolve_measures(read_catalog(spark, sf001), staging.columns)
    keys = {"province_id": F.col("kode_prov"), "month": F.col("tanggal")}
    plan = rollup_measures(staging, measures, keys)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
