"""Streaming rollups: running measure totals kept in checkpointed state.

The stream is grouped exactly like the batch fact and summed; Spark keeps the
running sums in its state store inside the checkpoint, so a restart resumes
from the last committed batch without recounting. No watermark is set, on
purpose: a row of any age still updates its group, and state is bounded by
the number of (geography, period) groups, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import period
from tallystar.operators.catalog import Measure
from tallystar.operators.rollup import aggregate_measures, unpivot_measures
from tallystar.streaming.sinks import VersionedBatchSink

COMPACT_EVERY = 50


def start_rollup(
    stream: DataFrame,
    measures: Sequence[Measure],
    keys: Mapping[str, Column],
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the running rollup; each batch writes the long rows of its changed groups.

    Every ``compact_every`` batches the totals are folded into a new base snapshot.
    """
    wide = aggregate_measures(stream, measures, keys)
    names = list(keys)
    sink = VersionedBatchSink(output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(unpivot_measures(batch, measures, names), batch_id)
        if (batch_id + 1) % compact_every == 0:
            sink.compact(batch.sparkSession, rollup_schema(names), [*names, "case_id"])

    writer = wide.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rollup_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [T.StructField("case_id", T.IntegerType()), T.StructField("total", T.DoubleType())]
    )


def current_totals(spark: SparkSession, output_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest total of every (keys, case_id) written by :func:`start_rollup`."""
    sink = VersionedBatchSink(output_path)
    return sink.read_latest(spark, rollup_schema(keys), [*keys, "case_id"])


def province_daily_keys() -> dict[str, Column]:
    """Group of the province daily fact: province code and raw report date."""
    return {"province_id": F.col("kode_prov"), "date": F.col("tanggal")}


def district_monthly_keys() -> dict[str, Column]:
    """Group of the district monthly fact: district code and parsed month."""
    return {"district_id": F.col("kode_kab"), "month": period("tanggal", "month")}


def run_rollup(
    spark: SparkSession,
    stream: DataFrame,
    measures: Sequence[Measure],
    keys: Mapping[str, Column],
    folder: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process everything available, stop, and return the current totals."""
    q = start_rollup(stream, measures, keys, f"{folder}/totals", f"{folder}/checkpoint", compact_every=compact_every)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_totals(spark, f"{folder}/totals", list(keys))
