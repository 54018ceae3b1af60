"""Near duplicates by SimHash fingerprints, joined through Golay codewords."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.components import connected_components
from tallystar.llm.store import keep, read_texts, texts_of

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
CODE_BITS, CHECK_BITS = 23, 11
# First bit and width of the three segments of a fingerprint, and of the halves of each.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
HALVES = (((0, 12), (12, 11)), ((23, 12), (35, 11)), ((46, 9), (55, 9)))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    last = max(len(words) - shingle_words, 0) + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 50_000):  # bounds the memory of very long texts
        spans = zip(ends[at : min(at + 50_000, last)], ends[min(at + shingle_words, len(words)) :])
        hashes = np.array([xxhash.xxh64_intdigest(joined[start : end - 1], HASH_SEED) for start, end in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for codewords."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - CHECK_BITS), 0)
    return words


def nearby_codewords() -> np.ndarray:
    """For each remainder, what turns a word into the codewords to which it and its 23 neighbours decode.

    Up to three errors decode to one codeword, so there are one or six of them;
    a row of one repeats it. Two words that differ in at most two bits have a
    common neighbour, and so a codeword in common.
    """
    errors = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(CODE_BITS), n)])
    decode = np.empty(1 << CHECK_BITS, np.int64)
    decode[_remainder(errors)] = errors
    flips = np.array([0, *(1 << bit for bit in range(CODE_BITS))])
    around = flips ^ decode[np.arange(1 << CHECK_BITS)[:, None] ^ _remainder(flips)]
    rows = [np.unique(row) for row in around]
    return np.array([np.resize(row, 6) for row in rows])


NEARBY = nearby_codewords()


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, and its position: two within four bits of each other share a key.

    Some segment has at most two errors, and those of the other two segments
    spare at least two of their four half-segments. So a key is a codeword near
    one segment with two half-segments of the others.
    """
    bits = lambda first, width: (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
    keys, rows = [], []
    for n, segment in enumerate(SEGMENTS):
        words = bits(*segment)
        codewords = (words[:, None] ^ NEARBY[_remainder(words)]) >> CHECK_BITS
        new = np.ones(codewords.shape, bool)
        new[:, 1:] = codewords[:, 1:] != codewords[:, :1]
        others = [half for m in range(3) if m != n for half in HALVES[m]]
        for k, (one, two) in enumerate(combinations(others, 2)):
            exact = (n * 6 + k) << 24 | bits(*one) << 12 | bits(*two)
            keys.append((exact[:, None] << 12 | codewords)[new])
            rows.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(rows)


def link_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Enough links to connect all fingerprints that chains of near ones connect: fewer than there are fingerprints."""
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            found, left = left[near], left[~near]
            links += [(one, other) for other in found]
            reached.extend(found)
    return links


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints (``print`` long) at up to ``max_bits`` bits.

    The fingerprints of a bucket share over 30 of their 64 bits. They are read
    as a sorted stream and linked as a tree, never in all pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"buckets only find fingerprints within {MAX_BITS} bits, not {max_bits}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 5000):
                signed = batch["print"].slice(at, 5000).to_numpy()
                keys, rows = bucket_keys(signed.view(np.uint64))
                yield pa.record_batch([pa.array(keys), pa.array(signed[rows])], names=["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            members = np.concatenate([members, batch["print"].to_numpy()])
            whole = np.searchsorted(keys, keys[-1:]).sum()  # the last bucket may go on in the next batch
            yield link_buckets(keys[:whole], members[:whole], max_bits)
            keys, members = keys[whole:], members[whole:]
        yield link_buckets(keys, members, max_bits)

    buckets = prints.mapInArrow(spread, "key long, print long").repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(link, "a long, b long")


def link_buckets(keys: np.ndarray, members: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    size = np.diff(first, append=len(keys))
    prints = members.view(np.uint64)
    twos = first[size == 2]
    near = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits]
    a, b = [members[near]], [members[near + 1]]
    for start, n in zip(first[size > 2], size[size > 2]):
        if links := link_within(prints[start : start + n], max_bits):
            ends = np.array(links, np.uint64).view(np.int64)
            a.append(ends[:, 0])
            b.append(ends[:, 1])
    return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``print`` (long) and ``component_id``.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` bits of the next, connects them; ``component_id`` is the
    smallest ``doc_id`` of the group. Null and empty texts have fingerprint
    zero, which is linked like any other. Every row gets a result, repeated
    ones too; rows with a null ``doc_id`` never name a group.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(values.view(np.int64))], names=["doc_id", "print"])

    texts = texts_of(docs)
    hashed = keep(texts.mapInArrow(hash_texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, print long"), "fingerprints")
    groups = keep(hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(link_prints(groups.select("print"), max_bits))
    rooted = groups.join(roots, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return hashed.join(named.select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all columns, of the smallest ``doc_id`` of each group; a null ``doc_id`` stays."""
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(read_texts(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
