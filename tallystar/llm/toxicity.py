"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts, texts_of
from tallystar.sources.tables import read_parquet_table

NGRAM_CHARS = (4, 5)
# The classifier is fitted on about this many labelled texts, the rest add little.
FIT_ROWS = 20_000
FIT_TASKS = 8
FEATURES = 1000
HASH_BITS = 20
THRESHOLD = 0.7
# Pseudo-documents of each class in a ratio, and the weight penalty.
SMOOTHING, PENALTY = 0.5, 1.0


class Model(NamedTuple):
    """Hashes of the chosen n-grams, sorted, with the weight of each, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every character n-gram of lower-cased texts, and the position of its text in the list.

    Each text counts as enclosed in blanks, so that words at its ends look like others.
    """
    lowered = [f" {text.lower()} " for text in texts]
    sizes = np.array([len(text) for text in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    text_of, ends = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes)
    hashes, owners = [], []
    with np.errstate(over="ignore"):
        for n in NGRAM_CHARS:
            whole = np.flatnonzero(np.arange(len(codes)) + n <= ends)
            rolled = np.zeros(max(len(codes) - n + 1, 0), np.uint64)
            for k in range(n):
                rolled = (rolled + codes[k : len(codes) - n + 1 + k] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                rolled ^= rolled >> np.uint64(29)
            hashes.append(rolled[whole])
            owners.append(text_of[whole])
    return np.concatenate(hashes), np.concatenate(owners)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit(labelled: DataFrame, features: int = FEATURES) -> Model:
    """Fit the classifier on texts with a label (``text``, ``label`` 0 or 1), some ten thousand at most.

    The tasks first count in how many texts of each class each bucket of n-grams
    occurs. Then they list which n-grams of the most telling buckets each text
    has; from these lists the driver fits the weights. With texts of one class
    only there is nothing to tell apart, and every text scores alike.
    """
    sample = keep(labelled.select("text", F.col("label").cast("int").alias("label")).repartition(FIT_TASKS), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros((2, 1 << HASH_BITS), np.int32), np.zeros(2, np.int64)
        for part in slices(batches):
            labels = part["label"].to_numpy()
            hashes, owners = ngram_hashes(part["text"].to_pylist())
            once = np.unique(owners << HASH_BITS | _bucket(hashes))
            for label in (0, 1):
                rows[label] += (labels == label).sum()
                np.add.at(seen[label], once[labels[once >> HASH_BITS] == label] & ((1 << HASH_BITS) - 1), 1)
        yield pa.record_batch([pa.array([0, 1]), pa.array(rows), pa.array([x.tobytes() for x in seen], pa.binary())], names=["label", "rows", "seen"])

    seen, rows = np.zeros((2, 1 << HASH_BITS)), np.zeros(2)
    for row in sample.coalesce(FIT_TASKS).mapInArrow(count, "label long, rows long, seen binary").toLocalIterator():
        seen[row["label"]] += np.frombuffer(row["seen"], np.int32)
        rows[row["label"]] += row["rows"]
    odds = float(np.log(rows[1] + SMOOTHING) - np.log(rows[0] + SMOOTHING))
    if not rows.all():
        return Model(np.empty(0, np.uint64), np.empty(0), odds)
    telling = np.zeros(1 << HASH_BITS, bool)
    telling[np.argsort(-np.abs(_certainty(seen, rows)), kind="stable")[: 2 * features]] = True

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, owners = ngram_hashes(part["text"].to_pylist())
            found = telling[_bucket(hashes)]
            own, ngram = owners[found], hashes[found]
            order = np.lexsort((ngram, own))
            own, ngram = own[order], ngram[order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (ngram[1:] != ngram[:-1])
            own, ngram = own[new], ngram[new]
            ends = np.searchsorted(own, np.arange(len(part) + 1))
            yield pa.record_batch([part["label"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ngram.view(np.int64)))], names=["label", "ngrams"])

    texts = sample.mapInArrow(present, "label int, ngrams array<long>").toArrow().combine_chunks()
    labels = texts["label"].to_numpy().astype(np.float64)
    lists = texts["ngrams"].combine_chunks()
    owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    ngrams, places = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    seen = np.stack([np.bincount(places[labels[owners] == label], minlength=len(ngrams)) for label in (0, 1)])
    chosen = np.sort(np.argsort(-np.abs(_certainty(seen, rows)), kind="stable")[:features])
    column = np.full(len(ngrams), -1)
    column[chosen] = np.arange(len(chosen))
    ratios = _log_ratio(seen, rows)[chosen]
    matrix = np.zeros((len(labels), len(chosen) + 1), np.float32)
    used = column[places] >= 0
    matrix[owners[used], column[places[used]]] = ratios[column[places[used]]]
    matrix[:, -1] = 1
    weights = _logistic_regression(matrix, labels, odds)
    return Model(ngrams[chosen], weights[:-1] * ratios, float(weights[-1]))


def _log_ratio(seen: np.ndarray, rows: np.ndarray) -> np.ndarray:
    share = (seen + SMOOTHING) / (rows[:, None] + 2 * SMOOTHING)
    return np.log(share[1]) - np.log(share[0])


def _certainty(seen: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The log-count ratio in standard errors."""
    return _log_ratio(seen, rows) / np.sqrt((1 / (seen + SMOOTHING)).sum(axis=0))


def _logistic_regression(matrix: np.ndarray, labels: np.ndarray, odds: float) -> np.ndarray:
    """Newton's method with an L2 penalty on all weights but the last, the intercept.

    A step is halved until it lowers the loss, without which separable classes diverge.
    """
    weights, penalty = np.zeros(matrix.shape[1]), np.full(matrix.shape[1], PENALTY)
    weights[-1], penalty[-1] = odds, 1e-6

    def loss(tried: np.ndarray) -> float:
        sums = matrix @ tried
        return float((np.logaddexp(0, sums) - labels * sums).sum() + (penalty * tried * tried).sum() / 2)

    now = loss(weights)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (chance - labels) + penalty * weights
        curve = (matrix * (chance * (1 - chance)).astype(np.float32)[:, None]).T @ matrix + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while (after := loss(weights - step)) > now and np.abs(step).max() > 1e-6:
            step /= 2
        if after >= now:
            break
        weights, gained, now = weights - step, now - after, after
        if gained < 1e-6 * now:
            break
    return weights


def chances(texts: list[str | None], model: Model) -> np.ndarray:
    """How likely each text is toxic, 0 to 1."""
    telling, size = np.zeros(1 << HASH_BITS, bool), max(len(model.ngrams), 1)
    telling[_bucket(model.ngrams)] = True
    hashes, owners = ngram_hashes([text or "" for text in texts])
    maybe = np.flatnonzero(telling[_bucket(hashes)])
    at = np.minimum(np.searchsorted(model.ngrams, hashes[maybe]), size - 1)
    known = model.ngrams[at] == hashes[maybe] if len(maybe) else np.zeros(0, bool)
    once = np.unique(owners[maybe[known]] * size + at[known])
    total = np.bincount(once // size, weights=model.weights[once % size], minlength=len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of every row, null and empty texts included."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch([part["doc_id"], pa.array(chances(part["text"].to_pylist(), model))], names=["doc_id", "score"])

    texts = texts_of(docs)
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""

    text_at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(chances(part.column(text_at).to_pylist(), model) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def labelled_texts(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """About ``fit_rows`` texts with a toxicity label that may be learned from, chosen by a hash of ``doc_id``."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, fit_rows / max(labels.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    return texts_of(docs).join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and the decision at ``THRESHOLD``."""
    texts = read_texts(spark, root)
    model = fit(labelled_texts(texts, read_parquet_table(spark, root, "labels")))
    scored = score_texts(texts, model)
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
