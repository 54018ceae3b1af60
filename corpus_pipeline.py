"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Its result is
written to shared storage and read again, so a stage is never computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import lines, packing, privacy, simhash, toxicity
from tallystar.llm.store import keep
from tallystar.sources.tables import read_parquet_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not reject."""
    model = toxicity.fit(toxicity.labelled_texts(docs, read_parquet_table(spark, root, "labels")))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return _same_columns(lines.drop_repeated_passages(docs, passages=None), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data and what gives it away replaced."""
    return _same_columns(privacy.sanitise(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in sequences for training."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``; ``n_chars`` follows the changed text."""
    return changed.select(*(F.length("text").cast(docs.schema[name].dataType).alias(name) if name == "n_chars" else name for name in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_parquet_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), f"pipeline/{name}")
    return docs
