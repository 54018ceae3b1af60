"""Choosing the documents that look most like a target corpus: importance resampling over hashed word runs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts
from tallystar.sources.tables import read_parquet_table

BUCKETS = 10_000
RUN_WORDS = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
# Ranks are assigned in this many segments, whose bounds come from about ten times as many samples.
SEGMENTS = 1000
# So many words of a text are in memory at once.
BLOCK_WORDS = 100_000

# Letters and digits of ASCII, and every byte of other characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a UTF-8 text, how many words it has and the bucket of every run that ends in it.

    A run is 1 to ``RUN_WORDS`` consecutive words joined by a blank. The checksum
    of a longer run goes on from that of the run one word shorter.
    """
    words, before = (found.group() for found in WORD.finditer(text.lower())), []
    while block := list(islice(words, BLOCK_WORDS)):
        known = before + block
        sums = list(map(crc32, known))
        buckets = [sums[len(before) :]]
        following = [b" " + word for word in known]
        for longer in range(1, RUN_WORDS):
            sums = list(map(crc32, following[longer:], sums))
            buckets.append(sums[max(len(before) - longer, 0) :])
        before = known[1 - RUN_WORDS :]
        yield len(block), np.concatenate([np.array(part, np.int64) for part in buckets]) % BUCKETS


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket`` and ``n``, the number of word runs of all texts in it; buckets without any are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in word_run_buckets(text.as_py() or b""):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """What a word run of each bucket adds to a weight: the smoothed log ratio of its share in ``target`` to that in ``corpus``.

    In thousandths, rounded down. Only the ``BUCKETS`` counts of both pass through the driver.
    """
    seen, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, texts in ((seen, corpus), (wanted, target)):
        for row in bucket_counts(texts).collect():
            counts[row["bucket"]] = row["n"]
    s_all, t_all = float(seen.sum()) + BUCKETS, float(wanted.sum()) + BUCKETS
    ratios = ((wanted + 1) * s_all) / ((seen + 1) * t_all)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs), ``weight`` (their gains) and ``score`` of every document.

    The score is the weight plus Gumbel noise drawn from a hash of the id, so the
    highest scores are a draw without replacement in proportion to the weights'
    exponentials, and the same draw every time. Without an id there is no score.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((len(batch), 3), np.int64)
            for row, text in enumerate(batch["text"]):
                for n_words, buckets in word_run_buckets(text.as_py() or b""):
                    sums[row] += (n_words, len(buckets), gains[buckets].sum())
            yield pa.record_batch([batch["doc_id"], *map(pa.array, sums.T)], names=["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    weighed = texts.mapInArrow(weigh, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def rank_highest(rows: DataFrame, percent: int, segments: int = SEGMENTS) -> DataFrame:
    """``rows`` with the exact ``rank`` from 1 of the highest ``percent`` in a hundred of those with a ``score``.

    Ties go to the smaller ``doc_id``, a whole number that is null only without a
    score; all other rows have a null ``rank``. Sorts by regular sampling: each
    partition sorts its run and gives rows at regular distances, among which
    regular splitters bound the segments. Rows move to their segment and are
    merged there, and the sizes of the segments before it complete each rank.
    Segments that start beyond the last rank do not move.
    """
    scored = rows.where("score is not null").select("score", "doc_id")
    n_scored = scored.count()
    count, step = n_scored * percent // 100, max(n_scored // (10 * segments), 1)
    order = [F.col("score").desc(), F.col("doc_id")]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs start apart, so that many short ones give their share of samples too.
        skip = int(TaskContext.get().partitionId() * 0.618 % 1 * step)
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, len(batch), step)))
            skip = (skip - len(batch)) % step if skip < len(batch) else skip - len(batch)

    samples = scored.sortWithinPartitions(*order).mapInArrow(sample, scored.schema).collect()
    samples.sort(key=lambda row: (-row["score"], row["doc_id"]))
    splitters = [samples[len(samples) * i // segments] for i in range(1, segments)] if samples else []
    highs, ids = (np.array([row[name] for row in splitters], np.int64) for name in ("score", "doc_id"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, doc_id = (batch[name].fill_null(0).to_numpy() for name in ("score", "doc_id"))
            segment, tied_until = (np.searchsorted(-highs, -score, side) for side in ("left", "right"))
            for row in np.flatnonzero(segment < tied_until):
                segment[row] += np.searchsorted(ids[segment[row] : tied_until[row]], doc_id[row], "right")
            yield batch.append_column("segment", pa.array(segment.astype(np.int32), mask=batch["score"].is_null().to_numpy(False)))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    placed = keep(rows.mapInArrow(place, f"{schema}, segment int"), "resample-segments")
    before, starts = 0, []
    for row in placed.where("segment is not null").groupBy("segment").count().orderBy("segment").collect():
        if before < count:
            starts.append((row["segment"], before))
        before += row["count"]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "segment int, before long"))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    rank = (F.col("before") + within).alias("rank")
    merged = placed.join(offsets, "segment").select(*rows.columns, F.when(rank <= count, rank).alias("rank"))
    return merged.unionByName(placed.join(offsets, "segment", "left_anti").select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its weight towards the texts of ``target`` and, if drawn, its rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (null: not drawn). Null and empty texts weigh 0. Rows without
    ``doc_id`` have no score and are never drawn. Rows that repeat an id have
    the same noise and a rank each.
    """
    weighed = keep(weigh_texts(docs, bucket_gains(docs, target)), "resample-weights")
    able = weighed.where(F.col("score").isNotNull() & (F.col("n_words") >= min_words))
    others = weighed.where(F.col("score").isNull() | (F.col("n_words") < min_words))
    ranked = rank_highest(able, percent).unionByName(others, allowMissingColumns=True)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark texts."""
    return resample(read_texts(spark, root), read_parquet_table(spark, root, "benchmark").select("text"))
