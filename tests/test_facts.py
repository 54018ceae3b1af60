import pytest

from oracle import assert_same_rows
from tallystar.operators.catalog import Measure, resolve_measures
from tallystar.plans import facts
from tallystar.sources.tables import read_catalog, read_staging

CASES = [
    (facts.PROVINCE_DAILY, facts.PROVINCE_DAILY_SQL),
    (facts.PROVINCE_MONTHLY, facts.PROVINCE_MONTHLY_SQL),
    (facts.PROVINCE_YEARLY, facts.PROVINCE_YEARLY_SQL),
    (facts.DISTRICT_MONTHLY, facts.DISTRICT_MONTHLY_SQL),
    (facts.DISTRICT_YEARLY, facts.DISTRICT_YEARLY_SQL),
    (facts.DISTRICT_DAILY, facts.DISTRICT_DAILY_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("spec,sql", CASES, ids=[c[0].name for c in CASES])
def test_fact_matches_sql(spark, request, root_name, spec, sql):
    root = request.getfixturevalue(root_name)
    staging, catalog = read_staging(spark, root), read_catalog(spark, root)
    measures = resolve_measures(catalog, staging.columns)
    assert_same_rows(facts.build_fact(staging, measures, spec), sql, root)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (facts.sub_district_monthly, facts.SUB_DISTRICT_MONTHLY_SQL),
        (facts.province_daily_parsed, facts.PROVINCE_DAILY_PARSED_SQL),
        (facts.status_group_monthly, facts.STATUS_GROUP_MONTHLY_SQL),
        (facts.all_grain_rollup, facts.ALL_GRAIN_ROLLUP_SQL),
    ],
    ids=["sub_district_monthly", "province_daily_parsed", "status_group_monthly", "all_grain_rollup"],
)
def test_derived_rollups_match_sql(spark, odd, fn, sql):
    staging, catalog = read_staging(spark, odd), read_catalog(spark, odd)
    measures = resolve_measures(catalog, staging.columns)
    assert_same_rows(fn(staging, measures), sql, odd)


def test_facts_merge_spellings_of_codes_and_dates(spark, odd):
    source, catalog = read_staging(spark, odd), read_catalog(spark, odd)
    measures = resolve_measures(catalog, source.columns)
    assert_same_rows(facts.facts_any_spelling(source, measures), facts.FACTS_ANY_SPELLING_SQL, odd)
    # Made-up spellings of one district and one day.
    spelled = [("Ab", "2020-3-5"), ("ab ", "2020/03/05"), ("\u00e1B", "20200305"), ("AB", "05-03-2020"), ("AB", "2020-03-051"), ("AB", "31-02-2020")]
    rows = spark.createDataFrame([(k, k, d, 1) for k, d in spelled], "kode_prov string, kode_kab string, tanggal string, n long")
    one = facts.facts_any_spelling(rows, [Measure(1, "group", "n")], [facts.DISTRICT_MONTHLY])
    assert sorted(map(tuple, one.collect()), key=str) == [("district_monthly", "AB", "2020-03", 1, 4.0), ("district_monthly", "AB", None, 1, 2.0)]


def test_codes_of_other_signs_stay_apart(spark):
    # Made-up codes: the first three are one, the others each their own.
    codes = ["Ä1 ", "a1", "A\u03081", "ä\uff11", "ß", "ss", "a\u00ad1", None]
    staging = spark.createDataFrame([(code, code, "2020-03-01", 1) for code in codes], "kode_prov string, kode_kab string, tanggal string, m long")
    rows = facts.facts_any_spelling(staging, [Measure(1, "g", "m")]).where("grain = 'province_yearly'").collect()
    assert sorted(row.total for row in rows) == [1, 1, 1, 1, 1, 3]
