"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import read_texts, texts_of

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in spans of at least this many characters.
SPAN_CHARS = 50_000
# Unicode white space; Python's \s also holds four control characters that it lacks.
WHITE_RUN = re.compile(r"[^\S\x1c-\x1f]+")


class Encoder:
    """Token ids of whole texts, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.by_pattern = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= SPAN_CHARS:
            return self.by_pattern.encode_ordinary(text)
        ids: list[int] = []
        for span, is_blank in safe_spans(text):
            ids += (self.one_piece if is_blank else self.by_pattern).encode_ordinary(span)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.by_pattern.decode_bytes(ids)


def safe_spans(text: str, size: int = SPAN_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a long text where the split pattern always ends a piece.

    That is before white space that follows other text, and before the last
    character of a run of white space, which the pattern joins to the next word.
    A run longer than ``size`` is one piece of its own (marked True), because
    the pattern's look-ahead overflows on it.
    """
    start = 0
    for run in WHITE_RUN.finditer(text):
        first, end = run.span()
        if end - first > size:
            if first > start:
                yield text[start:first], False
            start = end if end == len(text) else end - 1
            yield text[first:start], True
        elif first - start >= size:
            yield text[start:first], False
            start = first
    if start < len(text):
        yield text[start:], False


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read once on the driver and sent along with the tasks (about 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def rank_encoder(rank_file: bytes) -> Encoder:
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (array of int) and ``decoded`` (the bytes the ids stand for).

    Every row is encoded whole, repeated ``doc_id`` values each for themselves.
    A null or empty text has no ids. Other columns are left out.
    """
    rank_file = read_ranks(rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text) for text in part["text"].to_pylist()]
                decoded = pa.array([encoder.decode(x) for x in ids], pa.binary())
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), decoded], names=["doc_id", "ids", "decoded"])

    texts = texts_of(docs)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    The last equals the digest of the text itself, which shows that nothing was lost.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_texts(spark, root), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
