import os
import tempfile

import pyarrow.parquet as pq

from oracle import assert_same_rows
from tallystar.config import DEFAULT_DATABASE, state_folder
from tallystar.operators.catalog import catalog_measures, resolve_measures
from tallystar.plans import facts, ingest, jobs
from tallystar.sources.tables import PAYLOADS, read_catalog, read_staging, read_table_stream
from tallystar.streaming import rollups
from tallystar.streaming.feed import PAYLOAD_SCHEMA, FeedStreamPaths, quarantine_view, run_feed_stream
from tallystar.streaming.sinks import VersionedBatchSink


def _split(src: str, dest: str, parts: int, sort_by: str | None = None):
    """Write a table as several Parquet files, the input of a file stream."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    step = -(-n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_stream_rollup_survives_restart_and_matches_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    staging = read_staging(spark, odd)
    measures = resolve_measures(read_catalog(spark, odd), staging.columns)
    stage_dir = os.path.join(work, "all")
    os.makedirs(stage_dir)
    files = _split(os.path.join(odd, "case_staging.parquet"), stage_dir, 4)
    folder = os.path.join(work, "rollup")
    # First run sees half of the files, the restart the rest.
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    stream = spark.readStream.schema(staging.schema).option("maxFilesPerTrigger", 1).parquet(src)
    rollups.run_rollup(spark, stream, measures, rollups.province_daily_keys(), folder)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    stream = spark.readStream.schema(staging.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = rollups.run_rollup(spark, stream, measures, rollups.province_daily_keys(), folder, compact_every=1)
    assert VersionedBatchSink(os.path.join(folder, "totals")).batches_since_base(spark) == 0
    expected = f"SELECT province_id, case_id, date, total FROM ({facts.PROVINCE_DAILY_SQL})"
    assert_same_rows(out.select("province_id", "case_id", "date", "total"), expected, odd)


def test_versioned_sink_ignores_unfinished_and_repeated_attempts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = VersionedBatchSink(os.path.join(work, "out"))
    df = spark.createDataFrame([("a", 1, 1.0)], "k string, case_id int, total double")
    sink(df, 0)
    sink(df, 0)  # a replayed batch writes a second attempt
    sink(spark.createDataFrame([("a", 1, 5.0)], "k string, case_id int, total double"), 1)
    os.makedirs(os.path.join(work, "out", "batch_id=2", "attempt=unfinished"))
    schema = "k string, case_id int, total double"
    rows = sink.read_latest(spark, schema, ["k", "case_id"]).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 5.0)]
    assert sink.read_all(spark, schema).count() == 2
    assert sink.compact(spark, schema, ["k", "case_id"]) == 1
    sink(spark.createDataFrame([("b", 1, None)], schema), 2)
    assert sink.read_all(spark, schema).count() == 2  # the base plus batch 2
    rows = sorted(tuple(r) for r in sink.read_latest(spark, schema, ["k", "case_id"]).collect())
    assert rows == [("a", 1, 5.0), ("b", 1, None)]


def test_feed_stream_equals_batch_staging_across_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    os.makedirs(src)
    all_dir = os.path.join(work, "all")
    os.makedirs(all_dir)
    files = _split(os.path.join(sf001, "feed_payloads.parquet"), all_dir, 3, sort_by="fetched_at")
    catalog = read_catalog(spark, sf001)
    measures = resolve_measures(catalog, [r.status_detail for r in catalog.collect()])
    paths = FeedStreamPaths(os.path.join(work, "feed"))
    os.link(files[0], os.path.join(src, os.path.basename(files[0])))
    run_feed_stream(spark, spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src), measures, paths)
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    out = run_feed_stream(spark, spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src), measures, paths)
    assert_same_rows(out, ingest.STAGE_FEED_SQL, sf001)
    rejects = spark.read.parquet(paths.rejects)
    assert_same_rows(rejects, ingest.PAYLOAD_REJECTS_SQL, sf001)


def test_jobs_resume_where_they_stopped(spark, sf0001):
    for job, sql in ((jobs.stream_district_monthly, facts.STREAM_DISTRICT_MONTHLY_SQL), (jobs.stream_province_daily, facts.STREAM_PROVINCE_DAILY_SQL)):
        assert_same_rows(job(spark, sf0001), sql, sf0001)
        assert_same_rows(job(spark, sf0001), sql, sf0001)
    folder = state_folder(spark, DEFAULT_DATABASE, "district_monthly", sf0001).removeprefix("file:")
    assert [name for name in os.listdir(os.path.join(folder, "totals")) if name.startswith("batch_id=")] == ["batch_id=0"]


def test_streamed_quarantine_matches_batch(spark, odd):
    measures = catalog_measures(read_catalog(spark, odd))
    paths = FeedStreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run_feed_stream(spark, read_table_stream(spark, odd, PAYLOADS), measures, paths)
    assert_same_rows(quarantine_view(spark, measures, paths), ingest.MEASURE_QUARANTINE_SQL, odd)
