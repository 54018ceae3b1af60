import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tallystar.operators.catalog import CatalogError, catalog_measures, resolve_measures
from tallystar.plans import feed, facts, ingest, jobs, staging, warehouse
from tallystar.plans.warehouse import EmptySnapshotError
from tallystar.sinks import versions
from tallystar.sinks.modes import APPEND, RECREATE, RELOAD, REPLACE, write_table
from tallystar.sources.tables import read_catalog, read_payloads, read_staging


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_swaps_rows_and_schema(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_replace")
    spark.createDataFrame([("old",)], "x string").write.saveAsTable("t_replace.t")
    new = spark.createDataFrame([(1, "a")], "id bigint, v string")
    out = write_table(new, "t_replace.t", REPLACE)
    assert out.columns == ["id", "v"] and _rows(out) == [(1, "a")]
    again = write_table(new, "t_replace.t", REPLACE)
    assert _rows(again) == [(1, "a")]


def test_reload_keeps_definition_and_column_order(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_reload")
    spark.sql("CREATE TABLE t_reload.d (province_id string, district_id string, district_name string) USING parquet")
    spark.sql("INSERT INTO t_reload.d VALUES ('stale', 'stale', 'stale')")
    rows = spark.createDataFrame([("k1", "p1", "n1")], "district_id string, province_id string, district_name string")
    out = write_table(rows, "t_reload.d", RELOAD)
    assert out.columns == ["province_id", "district_id", "district_name"]
    assert _rows(out) == [("p1", "k1", "n1")]
    assert _rows(write_table(rows, "t_reload.d", RELOAD)) == [("p1", "k1", "n1")]
    fresh = write_table(rows, "t_reload.absent", RELOAD)
    assert fresh.columns == ["district_id", "province_id", "district_name"]


def test_reload_keeps_comment_properties_and_location(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_keep")
    outside = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql(f"CREATE TABLE t_keep.d (v string, k int) USING parquet LOCATION '{outside}/d' COMMENT 'districts' TBLPROPERTIES ('team' = 'health')")
    described = lambda: {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED t_keep.d").collect()}
    before = described()
    for n in (1, 2):
        assert _rows(write_table(spark.createDataFrame([(n, "a")], "k int, v string"), "t_keep.d", RELOAD)) == [("a", n)]
    kept = ("Comment", "Table Properties", "Location", "Type", "v", "k")
    assert "districts" in before["Comment"] and [described()[name] for name in kept] == [before[name] for name in kept]
    assert [t.name for t in spark.catalog.listTables("t_keep")] == ["d"]


@pytest.mark.parametrize("stop_at", ["_write", "_show", "_commit"])
def test_publish_that_stops_shows_only_old_tables(spark, sf0001, odd, monkeypatch, stop_at):
    database, catalog = f"t_stopped{stop_at}", read_catalog(spark, odd)
    warehouse.refresh(spark, read_staging(spark, odd), catalog, database)
    staging.create_staging(spark, f"{database}.history", read_staging(spark, odd))
    tables = [*warehouse.TABLES, "history"]
    before = {name: _rows(spark.table(f"{database}.{name}")) for name in tables}
    real, calls = getattr(versions, stop_at), []

    def stop(*args):
        calls.append(args)
        if len(calls) == (1 if stop_at == "_commit" else 5):
            raise RuntimeError("stopped on purpose")
        return real(*args)

    monkeypatch.setattr(versions, stop_at, stop)
    with pytest.raises(RuntimeError):
        warehouse.refresh(spark, read_staging(spark, sf0001), catalog, database)
    if stop_at != "_show":
        calls[:] = [None] * (0 if stop_at == "_commit" else 4)
        with pytest.raises(RuntimeError):
            staging.merge_into_staging(spark, f"{database}.history", read_staging(spark, sf0001))
    monkeypatch.undo()
    assert {name: _rows(spark.table(f"{database}.{name}")) for name in tables} == before
    again = warehouse.refresh(spark, read_staging(spark, sf0001), catalog, database)
    assert_same_rows(again, warehouse.MANIFEST_SQL, sf0001)


def test_earlier_versions_stay_readable(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_versions")
    rows = lambda text: spark.createDataFrame([(c, c.lower()) for c in text], "k string, v string")
    first = versions.publish_together(spark, "t_versions", [versions.Table("t", rows("aAbB"), F.col("v"))])
    wider = rows("X").withColumns({"v": F.lit("a"), "more": F.lit(1)})
    versions.publish_together(spark, "t_versions", [versions.Table("t", wider, F.col("v"), ["a", "b"])])
    assert _rows(spark.table("t_versions.t")) == [("X", "a", 1)]
    assert _rows(versions.read_version(spark, "t_versions", "t", first).select("k")) == [("A",), ("B",), ("a",), ("b",)]
    assert versions.read_version(spark, "t_versions", "t", parts=["b"]).count() == 0
    versions.publish_together(spark, "t_versions", [versions.Table("t", rows(""), F.col("v"))])
    assert spark.table("t_versions.t").count() == 0


def test_refresh_reads_staging_once(spark, odd):
    source, catalog = read_staging(spark, odd), read_catalog(spark, odd)
    measures = resolve_measures(catalog, source.columns)
    plan = warehouse.warehouse_groupings(source, measures)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    for table in warehouse.warehouse_tables(source, catalog):
        assert not any("case_staging" in f for f in table.rows.inputFiles())


def test_recreate_declares_types_and_leaves_others(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_recreate")
    spark.createDataFrame([("stale",)], "x string").write.saveAsTable("t_recreate.district_yearly")
    spark.createDataFrame([(7,)], "keep int").write.saveAsTable("t_recreate.district_monthly")
    spec = facts.DISTRICT_YEARLY
    rows = spark.createDataFrame([(1, "k", 5, "2021", 2.0)], "id int, district_id string, case_id long, year string, total float")
    out = write_table(rows, "t_recreate.district_yearly", RECREATE, spec.schema)
    assert out.schema.simpleString() == "struct<id:bigint,district_id:string,case_id:int,year:string,total:double>"
    assert _rows(spark.table("t_recreate.district_monthly")) == [(7,)]


def test_append_matches_by_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_append")
    a = spark.createDataFrame([(1, "g", "d")], "id int, status_name string, status_detail string")
    write_table(a, "t_append.c", APPEND)
    out = write_table(a.select("status_detail", "id", "status_name"), "t_append.c", APPEND)
    assert _rows(out) == [(1, "g", "d"), (1, "g", "d")]


def test_failed_stage_leaves_target_untouched(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_fail")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("t_fail.t")
    bad = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("x"))
    with pytest.raises(Exception):
        write_table(bad, "t_fail.t", REPLACE)
    assert _rows(spark.table("t_fail.t")) == [(1,)]


def test_refresh_twice_is_identical_and_consistent(spark, sf001):
    staging, catalog = read_staging(spark, sf001), read_catalog(spark, sf001)
    first = _rows(warehouse.refresh(spark, staging, catalog, "t_wh"))
    snap1 = {t: _rows(spark.table(f"t_wh.{t}")) for t in warehouse.TABLES}
    second = _rows(warehouse.refresh(spark, staging, catalog, "t_wh"))
    snap2 = {t: _rows(spark.table(f"t_wh.{t}")) for t in warehouse.TABLES}
    assert first == second and snap1 == snap2
    totals = {r[0]: r for r in first}
    assert len({totals[f.name][2] for f in facts.WAREHOUSE_FACTS}) == 1
    ids = [r[0] for r in snap1["province_daily"]]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert_same_rows(spark.table("t_wh.province_monthly"), facts.PROVINCE_MONTHLY_SQL, sf001)
    assert_same_rows(spark.table("t_wh.district_yearly"), facts.DISTRICT_YEARLY_SQL, sf001)


def test_refresh_guard_rejects_bad_snapshots(spark, sf0001):
    staging, catalog = read_staging(spark, sf0001), read_catalog(spark, sf0001)
    before = _rows(warehouse.refresh(spark, staging, catalog, "t_guard"))
    with pytest.raises(EmptySnapshotError):
        warehouse.refresh(spark, staging.limit(0), catalog, "t_guard")
    bad = catalog.withColumn("status_detail", F.when(F.col("id") == 3, "no_such_column").otherwise(F.col("status_detail")))
    with pytest.raises(CatalogError):
        warehouse.refresh(spark, staging, bad, "t_guard")
    assert _rows(warehouse.manifest(spark, "t_guard")) == before


def test_stage_feed_publishes_staging_and_side_tables(spark, sf001):
    payloads, catalog = read_payloads(spark, sf001), read_catalog(spark, sf001)
    out = feed.stage_feed(spark, payloads, catalog, "t_feed", fail_on_rejects=False)
    assert_same_rows(out, ingest.STAGE_FEED_SQL, sf001)
    assert_same_rows(spark.table("t_feed.payload_rejects"), ingest.PAYLOAD_REJECTS_SQL, sf001)
    assert_same_rows(spark.table("t_feed.measure_quarantine"), ingest.MEASURE_QUARANTINE_SQL, sf001)
    with pytest.raises(ingest.RejectedPayloadsError):
        feed.stage_feed(spark, payloads, catalog, "t_feed")
    with pytest.raises(ingest.NoAcceptedRecordsError):
        feed.stage_feed(spark, payloads.where(F.col("status_code") != 200), catalog, "t_feed", fail_on_rejects=False)
    assert_same_rows(spark.table("t_feed.case_staging"), ingest.STAGE_FEED_SQL, sf001)


def test_feed_to_warehouse_matches_refresh_of_staged_feed(spark, sf001):
    payloads, catalog = read_payloads(spark, sf001), read_catalog(spark, sf001)
    m1 = _rows(feed.feed_to_warehouse(spark, payloads, catalog, "t_f2w", fail_on_rejects=False))
    staged = ingest.stage_records(payloads, warehouse.resolve_measures(catalog, [r.status_detail for r in catalog.collect()]))
    m2 = _rows(warehouse.refresh(spark, staged.drop("payload_id"), catalog, "t_f2w_ref"))
    assert m1 == m2
    assert _rows(feed.feed_to_warehouse(spark, payloads, catalog, "t_f2w", fail_on_rejects=False)) == m1


def test_staging_upsert_matches_sql(spark, odd):
    catalog = read_catalog(spark, odd)
    new = ingest.stage_records(read_payloads(spark, odd), catalog_measures(catalog)).drop("payload_id")
    merged = ingest.upsert_staging(read_staging(spark, odd), new)
    assert merged.schema == read_staging(spark, odd).schema
    assert_same_rows(merged, ingest.STAGING_UPSERT_SQL, odd)


def test_merge_rewrites_touched_months_only(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_merge")
    new = ingest.stage_records(read_payloads(spark, odd), catalog_measures(read_catalog(spark, odd))).drop("payload_id")
    staging.create_staging(spark, "t_merge.s", read_staging(spark, odd))
    _, before = versions.latest_parts(spark, "t_merge")
    out = staging.merge_into_staging(spark, "t_merge.s", new)
    assert_same_rows(out, ingest.STAGING_UPSERT_SQL, odd)
    _, after = versions.latest_parts(spark, "t_merge")
    touched = {f"s/{month}" for month in staging.months_of(new)}
    assert {part for part in after if after[part] != before.get(part)} == touched and set(before) - touched
    assert_same_rows(staging.merge_into_staging(spark, "t_merge.s", new), ingest.STAGING_UPSERT_SQL, odd)
    assert staging.merge_into_staging(spark, "t_merge.s", new.limit(0)).count() == out.count()


def test_manifests_match_sql(spark, odd):
    staging, catalog = read_staging(spark, odd), read_catalog(spark, odd)
    assert_same_rows(warehouse.refresh(spark, staging, catalog, "t_manifest"), warehouse.MANIFEST_SQL, odd)
    manifest = feed.feed_to_warehouse(spark, read_payloads(spark, odd), catalog, "t_manifest_feed", fail_on_rejects=False)
    assert_same_rows(manifest, feed.FEED_MANIFEST_SQL, odd)


def test_refresh_failing_mid_computation_leaves_tables(spark, sf0001):
    staging, catalog = read_staging(spark, sf0001), read_catalog(spark, sf0001)
    before = _rows(warehouse.refresh(spark, staging, catalog, "t_midfail"))
    # A measure column that cannot be summed fails inside the jobs, after validation.
    broken = staging.withColumn("confirmation_sembuh", F.lit("not a number"))
    with pytest.raises(Exception):
        warehouse.refresh(spark, broken, catalog, "t_midfail")
    assert _rows(warehouse.manifest(spark, "t_midfail")) == before


def test_merge_into_absent_staging_creates_it(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_merge_new")
    rows = read_staging(spark, sf0001)
    out = staging.merge_into_staging(spark, "t_merge_new.s", rows)
    assert out.columns == rows.columns and out.count() == rows.count()


def test_merged_rows_survive_the_next_run(spark, odd):
    jobs.staging_upsert(spark, odd, "t_history")
    extra = spark.table("t_history.staging_history").limit(1).withColumns({"tanggal": F.lit("2019-12-31"), "kode_kab": F.lit("000001")})
    staging.merge_into_staging(spark, "t_history.staging_history", extra)
    assert jobs.staging_upsert(spark, odd, "t_history").where("kode_kab = '000001'").count() == 1
