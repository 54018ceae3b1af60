"""Bounded-space online packing of documents into training sequences."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallystar.llm.bpe import Encoder
from tallystar.llm.store import keep, read_texts, texts_of

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 32
# Free room from this size on is filled by cutting a document; less stays as padding.
LEAST_CUT = 8
END_ID = 1
# Open windows of so many partitions are merged in one task (at most 16 MB of ids).
MERGED_PARTITIONS = 64

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents into windows of ``capacity`` ids, of which few are open at a time."""

    def __init__(self, capacity: int, open_windows: int, first_id: int, id_step: int = 1):
        self.capacity, self.open_windows = capacity, open_windows
        self.next_id, self.id_step = first_id, id_step
        self.windows: list[list] = []  # free room, rows
        self.closed: list[tuple] = []

    def _open(self) -> list:
        window = [self.capacity, [], self.next_id]
        self.next_id += self.id_step
        return window

    def _place(self, window: list, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        window[1].append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, window[2], self.capacity - window[0]))
        window[0] -= len(ids)

    def add(self, doc_id, ids: np.ndarray, start: int = 0, doc_tokens: int | None = None) -> None:
        doc_tokens = len(ids) if doc_tokens is None else doc_tokens
        while len(ids):
            if len(ids) >= self.capacity:
                window = self._open()
            elif fitting := [w for w in self.windows if w[0] >= len(ids)]:
                window = min(fitting, key=lambda w: w[0])
            elif len(self.windows) < self.open_windows:
                window = self._open()
                self.windows.append(window)
            else:  # the fullest leaves, after a cut has filled it
                window = min(self.windows, key=lambda w: w[0])
                if window[0] < LEAST_CUT:
                    self._close(window)
                    continue
            taken = min(window[0], len(ids))
            self._place(window, doc_id, start, ids[:taken], doc_tokens)
            start, ids = start + taken, ids[taken:]
            if window[0] == 0:
                self._close(window)

    def _close(self, window: list) -> None:
        self.closed += window[1]
        self.windows = [w for w in self.windows if w is not window]

    def take_closed(self) -> list[tuple]:
        rows, self.closed = self.closed, []
        return rows

    def take_open(self) -> list[tuple]:
        rows, self.windows = [row for window in self.windows for row in window[1]], []
        return rows


def read_vocabulary(path: str) -> str:
    """A ``tokenizers`` file of a byte-level BPE, read on the driver and sent along with the tasks (about 1 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def vocabulary_encoder(tokenizer_json: str) -> Encoder:
    """The ids that the ``tokenizers`` library gives, computed by tiktoken in a quarter of the time.

    Both merge the same pairs first because the file lists its merges in the
    order of their ids. Strings of special tokens in a text are ordinary text.
    """
    spec = json.loads(tokenizer_json)
    special = {token["content"] for token in spec["added_tokens"]}
    # Byte-level files write each byte as one printable character.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    return Encoder({bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special})


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID
) -> DataFrame:
    """Pack every document, ended by ``end_id``, into sequences of at most ``capacity`` ids.

    Each partition keeps at most ``open_windows`` windows open. A piece goes to
    the one it fits best; when none fits, the fullest is filled by a cut and
    leaves. What is still open at the end is merged across partitions.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. A null or empty text is
    packed as its end id alone; rows that repeat a ``doc_id`` are packed each
    for themselves.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    texts = texts_of(docs)
    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    columns = pa.schema([("doc_id", id_type), *((name, pa.int64()) for name in ("start", "length")), ("ids", pa.binary()), *((name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset"))])

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*pieces) if pieces else [()] * 7, columns)], schema=columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = vocabulary_encoder(vocabulary), TaskContext.get().partitionId()
        packer = Packer(capacity, open_windows, part << 32, 2)

        def marked(pieces: list[tuple], merge_in: int | None) -> pa.RecordBatch:
            return rows(pieces).append_column("merge_in", pa.array([merge_in] * len(pieces), pa.int64()))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, np.array([*encoder.encode(text.as_py()), end_id], dtype="<u4"))
                if len(packer.closed) > 2000:
                    yield marked(packer.take_closed(), None)
        yield marked(packer.take_closed(), None)
        yield marked(packer.take_open(), part // MERGED_PARTITIONS)

    def merge(key: tuple, pieces: pa.Table) -> pa.Table:
        packer = Packer(capacity, 1, (key[0].as_py() << 32) + 1, 2)
        for p in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            packer.add(p["doc_id"], np.frombuffer(p["ids"], dtype="<u4"), p["start"], p["doc_tokens"])
        return pa.Table.from_batches([rows(packer.take_closed() + packer.take_open())])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {PIECES}"
    packed = keep(texts.mapInArrow(pack, f"{schema}, merge_in long"), "packed")
    merged = packed.where("merge_in is not null").groupBy("merge_in").applyInArrow(merge, schema)
    return packed.where("merge_in is null").drop("merge_in").unionByName(merged)


def packed_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_texts(spark, root), os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
