"""Language-model scores by prediction by partial matching over byte contexts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep, read_texts, texts_of

# Bytes of context. A text starts after as many bytes END and ends with one; UTF-8 never has that byte.
ORDER = 5
END = b"\xff"
# The trie is sent to the scoring tasks in parts of about so many contexts with their next byte.
PART_ENTRIES = 4_000_000
# Words with at least this share of all tokens are sent along; there are at most 1 / share of them.
COMMON_SHARE = 1e-6
PSEUDO_COUNT = 0.1
CHUNK_ROWS = 500


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` before it as one number, where each text begins, and which are real.

    The numbers that run from one text into the next are not real.
    """
    padded = [END * ORDER + text + END for text in texts]
    sizes = np.array([len(text) for text in padded])
    codes = np.frombuffer(b"".join(padded) + END * ORDER, np.uint8)
    grams = np.zeros(len(codes) - ORDER, np.int64)
    for k in range(ORDER + 1):
        grams = grams << 8 | codes[k : len(grams) + k]
    ends = np.cumsum(sizes)
    real = np.ones(len(grams), bool)
    for back in range(1, ORDER + 1):
        real[ends - back] = False
    return grams, ends - sizes, real


class Trie:
    """Byte counts after contexts of 0 to ``ORDER`` bytes, with the escapes between the orders.

    A byte is coded at the longest context that it has followed. Leaving a
    longer one costs an escape, as likely as that context has different next
    bytes, and excludes these bytes from the shorter one. Because a shorter
    context has been followed by all that followed a longer one, one sum per
    context tells how much it excludes.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        """``short``: counts of byte pairs of all contexts, if ``grams`` are only a part of them."""
        self.symbols, self.contexts = [], []
        for order in range(ORDER + 1):
            source = short if short is not None and order < 2 else (grams, counts)
            keys, places = np.unique(source[0] & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(places, weights=source[1], minlength=len(keys))
            contexts, places = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.bincount(places, weights=seen), np.bincount(places)
            excludes = np.zeros(len(contexts))
            if order:
                shorter = self.symbols[-1]
                excludes = np.bincount(places, weights=shorter["seen"].to_numpy()[shorter.index.get_indexer(keys & ((1 << 8 * order) - 1))])
            self.symbols.append(pd.DataFrame({"seen": seen}, index=pd.Index(keys)))
            self.contexts.append(pd.DataFrame({"total": total, "kinds": kinds, "excludes": excludes}, index=pd.Index(contexts)))
        self.longest = np.log10(seen / (total + kinds)[places]) if len(keys) else seen

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        at = self.symbols[ORDER].index.get_indexer(grams)
        costs = self.longest[at] if len(self.longest) else np.zeros(len(grams))
        new = np.flatnonzero(at < 0)
        costs[new] = self._escaped(grams[new])
        return costs

    def _escaped(self, grams: np.ndarray) -> np.ndarray:
        costs, left = np.zeros(len(grams)), np.arange(len(grams))
        excluded, excluded_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(ORDER, -1, -1):
            keys = grams[left] & ((1 << 8 * (order + 1)) - 1)
            context = self.contexts[order].index.get_indexer(keys >> 8)
            left, keys, context, unknown = left[context >= 0], keys[context >= 0], context[context >= 0], left[context < 0]
            total, kinds, excludes = (self.contexts[order][name].to_numpy()[context] for name in ("total", "kinds", "excludes"))
            escape = kinds - excluded_kinds[left]
            divisor = total - excluded[left] + escape
            symbol = self.symbols[order].index.get_indexer(keys)
            found = symbol >= 0
            costs[left[found]] += np.log10(self.symbols[order]["seen"].to_numpy()[symbol[found]] / divisor[found])
            leaves = ~found & (escape > 0)  # a context without other bytes than the excluded ones is passed over
            costs[left[leaves]] += np.log10(escape[leaves] / divisor[leaves])
            excluded[left], excluded_kinds[left] = excludes, kinds
            left = np.concatenate([left[~found], unknown])
        costs[left] -= np.log10(256 - excluded_kinds[left])
        return costs


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def text_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, and one empty word for the end."""
    return [*text.split(), b""]


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``kind`` 0) and each byte with its context (``kind`` 1) occurs in lower-cased texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4 * CHUNK_ROWS):
                lowered = [text.as_py().encode().lower() for text in batch["text"].slice(at, 4 * CHUNK_ROWS)]
                words = Counter(word for text in lowered for word in text_words(text))
                grams, _, real = byte_grams(lowered)
                grams, seen = np.unique(grams[real], return_counts=True)
                keys = np.concatenate([np.fromiter(map(word_key, words), np.int64, len(words)), grams])
                kinds = np.repeat(np.array([0, 1], np.int8), [len(words), len(grams)])
                yield pa.record_batch([pa.array(kinds), pa.array(keys), pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), seen]))], names=["kind", "key", "seen"])

    return texts.select("text").mapInArrow(count, "kind byte, key long, seen long").groupBy("kind", "key").agg(F.sum("seen").alias("seen"))


def tries(grams: DataFrame) -> Iterator[tuple[int, int, Trie]]:
    """The trie in parts of a bounded size: number of the part, number of parts, part.

    All longer contexts that end in the same two bytes are in one part; each
    part has all contexts of up to one byte.
    """
    parts = -(-grams.count() // PART_ENTRIES) or 1
    arrays = lambda df: tuple(column.to_numpy() for column in df.toArrow().combine_chunks().itercolumns())
    pair = grams.groupBy((F.col("key") % 65536).alias("key")).agg(F.sum("seen").alias("seen"))
    pairs, pair_counts = arrays(pair.select("key", "seen"))
    for part in range(parts):
        keys, counts = arrays(grams.where(F.floor(F.col("key") / 256) % 65536 % parts == part).select("key", "seen"))
        yield part, parts, Trie(keys, counts, (pairs, pair_counts))


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of every text by byte contexts, and by single words for comparison.

    The counts come from the rows for which ``learn_from`` (over ``doc_id``)
    holds. Texts are lower-cased (A-Z); a null one counts as empty. Returns
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of them, those
    learned), ``train_tokens``, ``base_score`` (words, with ``PSEUDO_COUNT``
    added to each count) and ``score``. Repeated rows each get their result.
    """
    texts = texts_of(docs)
    spark = texts.sparkSession
    counts = keep(corpus_counts(texts.where(learn_from)), "corpus-counts")
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "seen")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    divisor = tokens + PSEUDO_COUNT * (vocabulary + 1)
    common = words.where(F.col("seen") >= COMMON_SHARE * tokens).toPandas()
    shared_words = spark.sparkContext.broadcast(pd.Series(common["seen"].to_numpy(), index=pd.Index(common["word"].to_numpy(), dtype=np.int64)))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def scorer(part: int, parts: int, trie):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known_words = shared_words.value
            for batch in (b.slice(at, CHUNK_ROWS) for b in batches for at in range(0, len(b), CHUNK_ROWS)):
                lowered = [text.as_py().encode().lower() for text in batch["text"]]
                grams, starts, real = byte_grams(lowered)
                real &= (grams >> 8 & 0xFFFF) % parts == part
                costs = np.zeros(len(grams))
                costs[real] = trie.value.costs(grams[real])
                own = [Counter(text_words(text)) if part == 0 else {} for text in lowered]
                sizes = np.array([len(counter) for counter in own])
                keys = np.fromiter((word_key(word) for counter in own for word in counter), np.int64, sizes.sum())
                times = np.fromiter((n for counter in own for n in counter.values()), np.int64, sizes.sum())
                at, row = known_words.index.get_indexer(keys), np.repeat(np.arange(len(own)), sizes)
                hit = at >= 0
                base = times[hit] * np.log10((known_words.to_numpy()[at[hit]] + PSEUDO_COUNT) / divisor)
                total = lambda values, rows: np.bincount(rows, weights=values, minlength=len(own)).astype(np.float64)  # without rows it gives integers
                rare_ends = np.concatenate([[0], np.cumsum(total(~hit, row))])
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        batch["version"],
                        pa.array(total(times, row).astype(np.int64)),
                        pa.array(total(times[hit], row[hit]).astype(np.int64)),
                        pa.array(total(base, row[hit])),
                        pa.array(np.add.reduceat(costs, starts)),
                        pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(keys[~hit])),
                        pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(times[~hit])),
                    ],
                    names=["doc_id", "version", "n_tokens", "n_known", "base_score", "score", "rare", "times"],
                )

        return score

    schema = f"doc_id {id_type}, version long, n_tokens long, n_known long, base_score double, score double, rare array<long>, times array<long>"
    versions = texts.withColumn("version", F.xxhash64("text"))
    scored = None
    for part, parts, trie in tries(counts.where("kind = 1")):
        some = keep(versions.mapInArrow(scorer(part, parts, spark.sparkContext.broadcast(trie)), schema), "scored-texts").withColumn("copies", F.lit(int(part == 0)))
        scored = some if scored is None else scored.unionByName(some)

    # Rare words meet their counts in a join; what each adds goes back to its text.
    rare = scored.select("doc_id", "version", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("doc_id", "version", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    rare = rare.join(words, "word", "left").select(
        "doc_id",
        "version",
        F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("seen").isNull(), 0).otherwise(F.col("times")).alias("n_known"),
        (F.col("times") * F.log10((F.coalesce("seen", F.lit(0)) + PSEUDO_COUNT) / divisor)).alias("base_score"),
        F.lit(0.0).alias("score"),
        F.lit(0).alias("copies"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score", "copies")]
    summed = scored.drop("rare", "times").unionByName(rare).groupBy("doc_id", "version").agg(*sums)
    # Rows that repeat both id and text were added up; each gets its share.
    each = lambda name: F.col(name) / F.col("copies")
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id",
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        each("base_score").alias("base_score"),
        each("score").alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """The tenth of documents that are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and word scores of every document, learned from those not held out."""
    scores = score_texts(read_texts(spark, root), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
