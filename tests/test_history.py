from datetime import date

import pytest

from oracle import assert_same_rows
from tallystar.operators.catalog import resolve_measures
from tallystar.plans import history, ingest
from tallystar.sources.tables import read_catalog, read_payloads, read_staging


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed(spark, request):
    root = request.getfixturevalue(request.param)
    staging, catalog = read_staging(spark, root), read_catalog(spark, root)
    measures = resolve_measures(catalog, staging.columns)
    return root, staging, ingest.stage_records(read_payloads(spark, root), measures), measures


def test_district_history(feed):
    assert_same_rows(history.dim_district_history(feed[1]), history.DIM_DISTRICT_HISTORY_SQL, feed[0])


def test_current_records(feed):
    root, staging, new, _ = feed
    assert_same_rows(history.current_records(staging, new), history.CURRENT_RECORDS_SQL, root)


def test_fact_changes(feed):
    root, staging, new, measures = feed
    assert_same_rows(history.fact_changes(staging, new, measures), history.FACT_CHANGES_SQL, root)


def test_a_name_that_returns_starts_a_new_version(spark):
    names = [("2020-03-01", "Kota Éa"), ("2020-03-02", "KOTA ÉA "), ("2020-03-02", "Kota Éa"), ("2020-03-05", "Baru"), ("2020-3-9", "Kota Éa"), ("junk", "Lain")]
    rows = spark.createDataFrame([("01", name, day) for day, name in names], "kode_kab string, nama_kab string, tanggal string")
    versions = [tuple(row)[1:] for row in history.dim_district_history(rows).orderBy("valid_from").collect()]
    assert versions == [
        ("Kota Éa", date(2020, 3, 1), date(2020, 3, 4)),
        ("Baru", date(2020, 3, 5), date(2020, 3, 8)),
        ("Kota Éa", date(2020, 3, 9), None),
    ]


def test_current_records_of_the_result_are_the_same(spark, feed):
    _, staging, new, _ = feed
    once = history.current_records(staging, new)
    twice = history.current_records(once, new)
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
