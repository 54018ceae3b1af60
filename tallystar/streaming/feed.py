"""Stage feed payloads continuously as they land.

One streaming query parses each payload once and appends, through Spark's
exactly-once file sink, one row per record of an accepted payload, one marker
row per accepted payload without records, and one row per reject. Two chained
queries read that landed log as a stream and append the rejects table and the
quarantine of bad measure values. Each query resumes from its own checkpoint
after a stop; the file sink's commit log keeps a replayed batch from
appearing twice.

Staging is not a table the stream overwrites: it is derived from the landed
log with the batch rule (latest accepted fetch per URL, tie: highest
payload_id), so after any sequence of batches, stops and restarts it equals
the batch staging of all payloads seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.catalog import Measure
from tallystar.plans import ingest

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def landed_log(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Per payload: its records as raw text, one marker row, or one reject row."""
    c = ingest.classify(payloads)
    rows = c.select(*ingest.PAYLOAD_COLUMNS, "outcome", F.posexplode_outer("content").alias("position", "rec"))
    return rows.select(
        *ingest.PAYLOAD_COLUMNS,
        "outcome",
        F.col("position").cast("int").alias("position"),
        *ingest.record_text_columns(F.col("rec"), measures, flags=True),
    )


@dataclass
class FeedStreamPaths:
    """Where the feed stream keeps its outputs and checkpoints, under one folder."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/landed_log"

    @property
    def rejects(self) -> str:
        return f"{self.root}/payload_rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/measure_quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.outputMode("append").start()


def log_schema(spark: SparkSession, measures: Sequence[Measure]) -> T.StructType:
    empty = spark.createDataFrame([], PAYLOAD_SCHEMA)
    return landed_log(empty, measures).schema


def start_landing(payload_stream: DataFrame, measures: Sequence[Measure], paths: FeedStreamPaths, available_now: bool = True) -> StreamingQuery:
    """The parsing query: payload stream -> landed log (exactly-once file sink)."""
    return _file_sink(landed_log(payload_stream, measures), paths.log, paths.checkpoint("landing"), available_now)


def start_side_tables(spark: SparkSession, measures: Sequence[Measure], paths: FeedStreamPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Chained queries over the landed log: rejects and measure quarantine."""
    log = spark.readStream.schema(log_schema(spark, measures)).parquet(paths.log)
    rejects = log.where(F.col("outcome") != ingest.ACCEPTED).select(
        *ingest.PAYLOAD_COLUMNS, F.col("outcome").alias("reason")
    )
    records = log.where((F.col("outcome") == ingest.ACCEPTED) & F.col("position").isNotNull())
    bad = ingest.quarantine_from_texts(records, measures)
    return [
        _file_sink(rejects, paths.rejects, paths.checkpoint("rejects"), available_now),
        _file_sink(bad, paths.quarantine, paths.checkpoint("quarantine"), available_now),
    ]


def staging_view(spark: SparkSession, measures: Sequence[Measure], paths: FeedStreamPaths) -> DataFrame:
    """Staging as of everything landed so far: records of each URL's latest accepted fetch."""
    log = spark.read.schema(log_schema(spark, measures)).parquet(paths.log)
    accepted = log.where(F.col("outcome") == ingest.ACCEPTED)
    used = ingest.latest_fetch_ids(accepted.select("payload_id", "url", "fetched_at"))
    records = accepted.where(F.col("position").isNotNull()).join(used, "payload_id", "left_semi")
    return ingest.type_records(records, measures)


def quarantine_view(spark: SparkSession, measures: Sequence[Measure], paths: FeedStreamPaths) -> DataFrame:
    """The streamed quarantine restricted to the payloads staging uses."""
    used = staging_view(spark, measures, paths).select("payload_id").distinct()
    bad = spark.read.schema("payload_id long, position int, measure string, raw_value string").parquet(paths.quarantine)
    return bad.join(used, "payload_id", "left_semi")


def run_feed_stream(spark: SparkSession, payload_stream: DataFrame, measures: Sequence[Measure], paths: FeedStreamPaths) -> DataFrame:
    """Process everything available through all three queries; return the staging view."""
    for q in [start_landing(payload_stream, measures, paths)]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    for q in start_side_tables(spark, measures, paths):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return staging_view(spark, measures, paths)
