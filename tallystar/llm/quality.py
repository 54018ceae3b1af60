"""Quality of texts: a regularised quadratic discriminant over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts
from tallystar.sources.tables import read_parquet_table

THRESHOLD = 0.7
# Long texts are read in blocks of so many bytes, and words compared within stretches of so many.
BLOCK_BYTES = 1 << 20
STRETCH_WORDS = 50

# Kinds of bytes: white space, small letters, capitals, digits, other characters of ASCII, parts of any others.
KINDS = np.full(256, 5, np.uint8)
KINDS[:128] = 4
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[97:123], KINDS[65:91], KINDS[48:58] = 1, 2, 3

COUNTS = ("words", "distinct", "marked", "lines", "small", "capitals", "digits", "signs", "others")
STATISTICS = 8
CELLS = STATISTICS + 1
# Each text is measured as if so many average words came before it, so that a short one is not far from all others by chance.
AVERAGE_WORDS = 20


class Class(NamedTuple):
    """One class's mean, the inverse of its covariance's Cholesky factor, and the log of its share and density at the mean."""

    mean: np.ndarray
    whiten: np.ndarray
    peak: float


def text_counts(text: bytes) -> np.ndarray:
    """The ``COUNTS`` of a UTF-8 text: of words, of line ends and of each kind of byte in words.

    ``marked`` words end in a sign of ASCII. ``distinct`` words are counted
    anew in every short stretch, so that long texts do not seem repetitive.
    """
    counts = np.zeros(len(COUNTS))
    for at in range(0, len(text), BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES]
        kinds = KINDS[np.frombuffer(block, np.uint8)]
        words = block.split()
        distinct = sum(len(set(words[i : i + STRETCH_WORDS])) for i in range(0, len(words), STRETCH_WORDS))
        marked = np.count_nonzero((kinds[:-1] == 4) & (kinds[1:] == 0)) + int(kinds[-1] == 4)
        counts += (len(words), distinct, marked, block.count(b"\n"), *np.bincount(kinds, minlength=6)[1:])
    return counts


def statistics(counts: np.ndarray, average: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each row of counts: sizes as logarithms and shares as log odds, which spread evenly."""
    words, distinct, marked, lines, *kinds = (counts + AVERAGE_WORDS * average).T
    _, capitals, digits, signs, _ = kinds
    inked = sum(kinds)
    odds = lambda part, whole: np.log(part) - np.log(np.maximum(whole - part, 0) + 0.5)
    return np.column_stack([
        np.log(words), np.log(inked / words), np.log(words / lines), odds(distinct, words),
        odds(marked, words), odds(capitals, inked), odds(digits, inked), odds(signs, inked),
    ])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every document; null texts count as empty. Each text is read once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(text.as_py() or b"") for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.list_(pa.float64()))], names=["doc_id", "counts"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    doc_id = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    counted = keep(texts.mapInArrow(count, f"{doc_id}, counts array<double>"), "text-counts")
    totals = counted.agg(*(F.coalesce(F.sum(F.get("counts", F.lit(i))), F.lit(0.0)) for i in range(len(COUNTS)))).first()
    average = (np.array(totals) + 1) / (totals[0] + 1)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch["counts"].flatten().to_numpy().reshape(-1, len(COUNTS)), average)
            yield pa.record_batch([batch["doc_id"], pa.array(list(stats), pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return counted.mapInArrow(transform, f"{doc_id}, stats array<double>")


def fit(labelled: DataFrame) -> tuple[Class, Class]:
    """Fit both classes on ``stats`` with a ``label`` of 0 or 1; all rows count, only sums reach the driver.

    Each covariance is shrunk towards uncorrelated statistics with the spread of
    all texts, as if the class held one more text of that kind per statistic. A
    class without texts so takes the mean and spread of all.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CELLS, CELLS))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), batch["stats"].flatten().to_numpy().reshape(len(batch), -1)])
            for label in (0, 1):
                own = rows[batch["label"].to_numpy() == label]
                sums[label] += own.T @ own
        yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "total"])

    sums = np.zeros(2 * CELLS * CELLS)
    for row in labelled.select("stats", "label").mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(2, CELLS, CELLS)
    total = sums.sum(axis=0)
    overall = total[0, 1:] / max(total[0, 0], 1)
    spread = np.maximum(np.diag(total)[1:] / max(total[0, 0], 1) - overall**2, 1e-3)
    classes = []
    for own in sums:
        n = own[0, 0]
        mean = own[0, 1:] / n if n else overall
        scatter = own[1:, 1:] - n * np.outer(mean, mean)
        factor = np.linalg.cholesky((scatter + len(spread) * np.diag(spread)) / (n + len(spread)))
        share = (n + 0.5) / (total[0, 0] + 1)
        classes.append(Class(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum())))
    return classes[0], classes[1]


def score_statistics(described: DataFrame, classes: tuple[Class, Class]) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely label 1 is, from the two classes' log densities."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch["stats"].flatten().to_numpy().reshape(len(batch), -1)
            low, high = (each.peak - (((stats - each.mean) @ each.whiten.T) ** 2).sum(axis=1) / 2 for each in classes)
            yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(np.clip(low - high, -500, 500))))], names=["doc_id", "score"])

    return described.mapInArrow(score, f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every document, learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null and empty texts are scored by their statistics like others. Labels that
    are null or neither 0 nor 1 are ignored; without any usable label, or with
    labels of one kind only, every text scores by the shares of the labels and
    by how far it lies from the labelled ones.
    """
    described = describe(docs)
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    return score_statistics(described, fit(described.join(known, "doc_id")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and the decision at ``THRESHOLD``."""
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    labels = read_parquet_table(spark, root, "labels").where(~out)
    scored = score_quality(read_texts(spark, root), labels)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
