import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tallystar.operators.catalog import catalog_measures
from tallystar.operators.dimensions import dim_district, dim_province
from tallystar.plans import ingest, jobs, update, warehouse
from tallystar.sinks import versions
from tallystar.sources.tables import read_catalog, read_payloads, read_staging


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _fact_rows(spark, database):
    return {name: _rows(spark.table(f"{database}.{name}")) for name in (*warehouse.TABLES, warehouse.STAGING)}


def test_updated_facts_equal_a_rollup_of_merged_staging(spark, odd):
    assert_same_rows(jobs.warehouse_incremental(spark, odd, "t_update"), update.UPDATED_FACTS_SQL, odd)
    once = _fact_rows(spark, "t_update")
    merged = spark.table("t_update.case_staging")
    assert once["dim_province"] == _rows(dim_province(merged)) and once["dim_district"] == _rows(dim_district(merged))
    for spec in update.facts.WAREHOUSE_FACTS:
        ids = [row[0] for row in once[spec.name]]
        assert len(set(ids)) == len(ids)
    jobs.warehouse_incremental(spark, odd, "t_update")
    assert _fact_rows(spark, "t_update") == once
    catalog = read_catalog(spark, odd)
    update.update_warehouse(spark, "t_update", merged.limit(0), catalog)
    assert _fact_rows(spark, "t_update") == once


def test_groups_without_rows_go_and_others_keep_their_ids(spark, sf0001):
    staging, catalog = read_staging(spark, sf0001), read_catalog(spark, sf0001)
    extra = staging.limit(1).withColumns({"tanggal": F.lit("2019-05-05"), "kode_kab": F.lit("77"), "kode_prov": F.lit("7"), "nama_prov": F.lit("once")})
    warehouse.refresh(spark, staging.union(extra), catalog, "t_gone", keep_staging=True)
    before = _fact_rows(spark, "t_gone")
    assert any("once" in row for row in before["dim_province"])
    _, parts = versions.latest_parts(spark, "t_gone")
    # The same district and day, now reported under another province.
    update.update_warehouse(spark, "t_gone", extra.withColumns({"kode_prov": F.lit("8"), "nama_prov": F.lit("moved")}), catalog)
    after = _fact_rows(spark, "t_gone")
    assert not any("once" in row for row in after["dim_province"]) and any("moved" in row for row in after["dim_province"])
    assert not any(row[1] == "7" for row in after["province_daily"]) and any(row[1] == "8" for row in after["province_yearly"])
    assert {row for row in before["province_daily"] if row[1] != "7"} == {row for row in after["province_daily"] if row[1] != "8"}
    # Only the month and the year of that day were written again.
    _, now = versions.latest_parts(spark, "t_gone")
    rewritten = {part for part in now if now[part] != parts.get(part) and not part.startswith("dim_")}
    assert rewritten == {"case_staging/2019-05", *(f"{spec.name}/2019" for spec in update.facts.WAREHOUSE_FACTS)}


def test_another_catalog_changes_all_groups(spark, odd):
    catalog = read_catalog(spark, odd)
    few = catalog.where("id < 9")
    warehouse.refresh(spark, read_staging(spark, odd), few, "t_catalog", keep_staging=True)
    new = ingest.stage_records(read_payloads(spark, odd), catalog_measures(catalog))
    update.update_warehouse(spark, "t_catalog", new, catalog)
    assert_same_rows(update.published_facts(spark, "t_catalog"), update.UPDATED_FACTS_SQL, odd)


def test_update_that_stops_leaves_the_old_tables(spark, sf0001, monkeypatch):
    staging, catalog = read_staging(spark, sf0001), read_catalog(spark, sf0001)
    warehouse.refresh(spark, staging, catalog, "t_halted", keep_staging=True)
    before = _fact_rows(spark, "t_halted")
    monkeypatch.setattr(update, "_update_dimension", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        update.update_warehouse(spark, "t_halted", staging.limit(20).withColumn("confirmation_sembuh", F.lit(5)), catalog)
    assert _fact_rows(spark, "t_halted") == before
