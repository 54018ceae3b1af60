"""Approximate nearest neighbours through a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.store import keep
from tallystar.sources.tables import read_parquet_table

NEAREST = 5
TREES = 4
LEAF_VECTORS = 256
# The trees are fitted on about so many vectors, and the number of leaves to search on so many of these.
FIT_VECTORS = 20_000
TRIAL_QUERIES = 200
TARGET_RECALL = 0.97
# Vectors and queries that meet in one task at a time.
BLOCK_ROWS = 4096
SEED = 11


class Forest(NamedTuple):
    """``directions[tree]``: one random direction per level. ``splits[tree]``: where each node splits (root 1, children 2n, 2n + 1)."""

    directions: np.ndarray
    splits: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.directions)), np.int64)
        for tree, (directions, splits) in enumerate(zip(self.directions, self.splits)):
            along, node = vectors @ directions, np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + (along[:, level] > splits[node])
            found[:, tree] = node
        return found

    def search(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Leaves of all trees, (tree, leaf), from one shared queue: first those for which the fewest splits must be overstepped the least."""
        along = np.einsum("d,tdl->tl", vector, self.directions).tolist()
        queue = [(0.0, tree, 0, 1) for tree in range(len(along))]
        heapify(queue)
        while queue:
            missed, tree, level, node = heappop(queue)
            while level < self.depth:
                beyond = along[tree][level] - self.splits[tree][node]
                node = 2 * node + (beyond > 0)
                level += 1
                heappush(queue, (max(missed, abs(beyond)), tree, level, node ^ 1))
            yield tree, node


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very large or small components keep their squares finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_forest(sample: np.ndarray, vectors: int) -> Forest:
    """Trees over unit vectors that split a sample in halves until leaves hold ``LEAF_VECTORS`` of all ``vectors``."""
    depth = max(0, min(int(np.ceil(np.log2(max(vectors, 1) / LEAF_VECTORS))), int(np.log2(max(len(sample), 8) / 8))))
    directions = np.random.default_rng(SEED).standard_normal((TREES, sample.shape[1], depth))
    splits = np.zeros((TREES, 1 << depth))
    for tree in range(TREES):
        along, node = sample @ directions[tree], np.ones(len(sample), np.int64)
        for level in range(depth):
            for one in range(1 << level, 2 << level):
                inside = along[node == one, level]
                splits[tree, one] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + (along[:, level] > splits[tree][node])
    return Forest(directions, splits, depth)


def leaves_to_search(forest: Forest, sample: np.ndarray, nearest: int) -> int:
    """How many leaves a query must visit to find ``TARGET_RECALL`` of its true neighbours, tried out on the sample."""
    homes, needed = forest.leaves(sample), []
    for query in range(0, len(sample), max(1, len(sample) // TRIAL_QUERIES)):
        nearness = sample @ sample[query]
        nearness[query] = -2
        true = np.argsort(-nearness)[:nearest]
        turn = {leaf: n for n, leaf in enumerate(forest.search(sample[query]), 1)}
        needed += [min(turn[tree, leaf] for tree, leaf in enumerate(home)) for home in homes[true].tolist()]
    return int(np.quantile(needed, TARGET_RECALL, method="higher")) if needed else 1


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` found vectors by cosine for each row of ``vectors`` (``vec_id``, ``embedding``) that ``queries`` selects.

    Equal vectors are searched for once: no more than ``nearest`` + 1 of them
    can be in a result, and these are the ones with the smallest ids. Each
    vector lies in one leaf of every tree; a query meets the vectors of the
    leaves that it visits and is compared with each in double precision.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id``
    and ``score``. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those of another length than most. Rows
    that repeat an id and vector count once.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("embedding") == (lengths["length"] if lengths else 0))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = keep(
        rows.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= nearest + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    asked = rows.where(queries)
    searched = keep(asked.groupBy("embedding").agg(F.min("vec_id").alias("asked_as")), "query-vectors")
    total, total_asked = distinct.count(), searched.count()
    share = min(1.0, FIT_VECTORS / max(total, 1))
    picked = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < int(share * 1_000_000)).select("embedding").toArrow()["embedding"]
    matrix = lambda column: column.combine_chunks().flatten().to_numpy().reshape(len(column), -1) if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy().reshape(len(column), -1)
    sample = unit(matrix(picked)) if len(picked) else np.zeros((0, 1))
    forest = fit_forest(sample, total)
    visits = leaves_to_search(forest, sample, nearest)
    blocks = total // (BLOCK_ROWS << forest.depth) + 1
    homes = forest.leaves(sample)
    query_blocks = total_asked * visits // (BLOCK_ROWS * TREES << forest.depth) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(unit(matrix(batch["embedding"])))
            for tree in range(TREES):
                bucket = pa.array(leaves[:, tree] * TREES + tree)
                yield pa.record_batch([bucket, batch["ids"], batch["embedding"]], names=["bucket", "ids", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 100) for b in batches for at in range(0, len(b), 100)):
            buckets, own, floors = [], [], []
            for n, vector in enumerate(unit(matrix(batch["embedding"]))):
                found = [leaf * TREES + tree for (tree, leaf), _ in zip(forest.search(vector), range(visits))]
                buckets += found
                own += [n] * len(found)
                # Vectors of the sample that the query will meet: what is further than enough of them is no result.
                met = np.isin(homes * TREES + np.arange(TREES), found).any(axis=1)
                nearness = sample[met] @ vector
                floors += [np.partition(nearness, -nearest - 1)[-nearest - 1] - 1e-9 if len(nearness) > nearest else -2.0] * len(found)
            yield pa.record_batch([pa.array(buckets, pa.int64()), batch["asked_as"].take(pa.array(own, pa.int64())), batch["embedding"].take(pa.array(own, pa.int64())), pa.array(floors, pa.float64())], names=["bucket", "asked_as", "embedding", "floor"])

    def compare(leaf: pa.Table, visitors: pa.Table) -> pa.Table:
        if not len(leaf) or not len(visitors):
            return pa.table({"asked_as": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        inside, outside = unit(matrix(leaf["embedding"])), unit(matrix(visitors["embedding"]))
        first_ids = np.array([ids[0] for ids in leaf["ids"].to_pylist()])
        floors, found, own, scores = visitors["floor"].to_numpy(), [], [], []
        for n, vector in enumerate(outside):
            nearness = inside @ vector
            close = np.arange(len(inside))
            if len(close) > nearest + 1:  # rounding may differ by the last digits, so near-ties stay in
                close = np.flatnonzero(nearness >= np.partition(nearness, -nearest - 1)[-nearest - 1] - 1e-9)
            exact = (inside[close] * vector).sum(axis=1)
            best = np.lexsort((first_ids[close], -exact))[: nearest + 1]
            best = best[exact[best] >= floors[n]]
            found += close[best].tolist()
            own += [n] * len(best)
            scores += exact[best].tolist()
        return pa.table({"asked_as": visitors["asked_as"].take(own), "ids": leaf["ids"].take(found), "score": pa.array(scores)})

    any_block = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    leaves = distinct.mapInArrow(place, "bucket long, ids array<long>, embedding array<double>")
    leaves = leaves.withColumn("block", one_block("embedding", blocks)).withColumn("query_block", any_block(query_blocks))
    visitors = searched.mapInArrow(visit, "bucket long, asked_as long, embedding array<double>, floor double")
    visitors = visitors.withColumn("query_block", one_block("asked_as", query_blocks)).withColumn("block", any_block(blocks))
    together = ("bucket", "block", "query_block")
    met = leaves.groupBy(*together).cogroup(visitors.groupBy(*together)).applyInArrow(compare, "asked_as long, ids array<long>, score double")

    best = Window.partitionBy("asked_as").orderBy(F.desc("score"), F.col("ids")[0])
    found = met.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1)
    everyone = asked.distinct().join(searched, "embedding").select(F.col("vec_id").alias("query_id"), "asked_as")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        everyone.join(found, "asked_as")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector among all vectors."""
    return nearest_vectors(read_parquet_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
