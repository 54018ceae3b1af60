"""Removal of passages that repeat across documents, by aligning pairs of documents that share rare lines."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.store import keep, keep_by
from tallystar.sources.tables import read_parquet_table

# The shortest repeated passage that is removed.
MIN_WORDS = 40
# A shorter line is too common to tell that two documents overlap, so the next ones join it; of a longer one the beginning tells enough.
LINE_CHARS, LINE_BEGIN = 24, 240
# Documents are compared when their shared lines, which may overlap, have so many characters.
SHARED_CHARS = 80
# So many later documents are compared with one copy of the document before them.
LATER_PER_COPY = 500

# Lines end at line breaks, and after sentences, clauses and long words, so that every passage has whole lines in it.
IN_WORD, BLANK, BREAK, CLAUSE = 1, 2, 4, 8
KINDS = {IN_WORD: r"\w+", BLANK: r"\s+", BREAK: r"[\n。！？、，]", CLAUSE: r"[.!?,;:]"}
LONG_WORD = 10
# Characters of scripts without blanks count as words of their own.
UNSPACED = r"぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003FFFF"
WORD = rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]++)"
INNER = re.compile(rf"[^\s{UNSPACED}]{{2}}")


# Lines are hashed as polynomials of their characters, from sums over so many characters at once.
BLOCK = 1 << 16
FACTOR = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kinds of every character, and the powers of ``FACTOR`` and of its inverse."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in KINDS.items():
        for found in re.finditer(pattern, every):
            kinds[found.start() : found.end()] |= kind
    powers = [np.cumprod(np.array([1] + [factor] * (BLOCK + LINE_BEGIN), np.uint64)) for factor in (FACTOR, pow(FACTOR, -1, 1 << 64))]
    return kinds, *powers


def rare_lines(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, keys of what follows each beginning of a line, long enough to be rare, and where it begins.

    A key is a hash whose lowest byte is the length of the line. Short texts are worked on together.
    """
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BLOCK:
            yield from _lines_of_group(group)
            group, size = [], 0
    if group:
        yield from _lines_of_group(group)


def _lines_of_group(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    kind_of, powers, inverse = _tables()
    # One character before each text and one after the last keep them apart.
    codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    gaps = np.cumsum([0, *(len(text) + 1 for text in texts)])
    kinds = kind_of.take(codes)
    outside = np.flatnonzero(kinds & IN_WORD == 0)
    kind = kinds[outside]
    after_long_word = np.append(False, outside[1:] - outside[:-1] > LONG_WORD)
    last = (kind & BREAK > 0) | (codes[outside] == ord(" ")) & (after_long_word | (kinds[outside - 1] & CLAUSE > 0))
    last[np.searchsorted(outside, gaps)] = True
    starts = outside[last] + 1
    first = np.searchsorted(starts, gaps + 1)  # the last one stands for the end
    ends = starts[1:].copy()
    ends[first[1:] - 1] -= 1
    starts = starts[:-1]
    text_end = np.repeat(gaps[1:], np.diff(first))
    end = np.append(ends, len(codes))[np.searchsorted(ends, starts + LINE_CHARS)]
    enough = end <= text_end
    starts, ends = starts[enough], np.minimum(end[enough], starts[enough] + LINE_BEGIN)
    while (blank := kinds[ends - 1] & BLANK > 0).any():
        blank &= ends > starts
        if not blank.any():
            break
        ends -= blank
    keys = np.empty(len(starts), np.uint64)
    for block in range(0, len(codes), BLOCK):
        own = slice(*np.searchsorted(starts, (block, block + BLOCK)))
        part = codes[block : block + BLOCK + LINE_BEGIN]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        keys[own] = (sums[ends[own] - block] - sums[starts[own] - block]) * inverse[starts[own] - block]
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(FACTOR)
    keys = (keys & ~np.uint64(255) | (ends - starts).astype(np.uint64)).view(np.int64)
    bounds = np.searchsorted(starts, gaps).tolist()
    for gap, low, high in zip(gaps.tolist(), bounds, bounds[1:]):
        yield keys[low:high], starts[low:high] - gap - 1


def patience_anchors(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first place, in which the second places rise too."""
    tops: list[int] = []
    piles: list[tuple[int, int, tuple | None]] = []
    for place, other in pairs:
        at = bisect_left(tops, other)
        card = (place, other, piles[at - 1] if at else None)
        tops[at : at + 1], piles[at : at + 1] = [other], [card]
    found, card = [], piles[-1] if piles else None
    while card:
        found.append(card[:2])
        card = card[2]
    return found[::-1]


def _agreement(a: str, b: str) -> int:
    """How many characters from the start two texts have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _reach(a: str, i: int, b: str, j: int) -> int:
    """How far the texts agree from two places on; looks ahead no further than twice that."""
    step = 64
    while a[i : i + step] == b[j : j + step] and i + step < len(a) and j + step < len(b):
        step *= 2
    return _agreement(a[i : i + step], b[j : j + step])


def _reach_back(a: str, i: int, b: str, j: int) -> int:
    step = 64
    while step < min(i, j) and a[i - step : i] == b[j - step : j]:
        step *= 2
    return _agreement(a[max(i - step, 0) : i][::-1], b[max(j - step, 0) : j][::-1])


def _passage(later: str, at: int, earlier: str, other: int) -> tuple[int, int]:
    """The common passage around two equal lines, grown to both sides by whole words."""
    start, end, shift = at - _reach_back(later, at, earlier, other), at + _reach(later, at, earlier, other), other - at
    cut = lambda place: place > 0 and INNER.match(later, place - 1) or place + shift > 0 and INNER.match(earlier, place + shift - 1)
    while start < at and (cut(start) or later[start].isspace()):
        start += 1
    while end > at and cut(end):
        end -= 1
    return start, end


def common_passages(later: str, lines: tuple[np.ndarray, np.ndarray], earlier: str, known: tuple[np.ndarray, np.ndarray], min_words: int) -> list[tuple[int, int]]:
    """Where in ``later`` passages of ``min_words`` words or more lie that ``earlier`` holds too.

    ``lines`` and ``known`` are the rare lines of both, the latter sorted. Lines found once
    in both documents anchor a patience alignment, and each anchor grows word by
    word beyond its line. Then the lines outside these passages are tried, so
    moved and repeated passages are found too.
    """
    long_enough = re.compile(rf"(?:\s*+{WORD}){{{min_words}}}")
    (own, begins), (keys, places) = lines, known
    low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
    found = high > low
    shared = list(zip(begins[found].tolist(), low[found].tolist(), high[found].tolist()))
    once: dict[int, int | None] = {}
    for at, low, _ in shared:
        once[low] = None if low in once else at
    unique = [(at, int(places[low])) for at, low, high in shared if once[low] is not None and high == low + 1]
    starts: list[int] = []
    passages: list[tuple[int, int]] = []
    tried: dict[int, int] = {}  # how far the texts were compared at each distance between them

    def covered(at: int) -> bool:
        before = bisect_right(starts, at)
        return before > 0 and at < passages[before - 1][1]

    def grow(at: int, other: int) -> None:
        if at < tried.get(other - at, 0):
            return
        start, end = _passage(later, at, earlier, other)
        tried[other - at] = end
        if end - start >= min_words and long_enough.match(later, start, end):
            where = bisect_right(starts, start)
            starts.insert(where, start)
            passages.insert(where, (start, end))

    for at, other in patience_anchors(unique):
        if not covered(at):
            grow(at, other)
    # Most lines lie in passages by now.
    before = np.searchsorted(np.array(starts, np.int64), begins[found], "right")
    open_lines = begins[found] >= np.array([0] + [end for _, end in passages])[before]
    for n in np.flatnonzero(open_lines).tolist():
        at, low, high = shared[n]
        for other in places[low:high].tolist():
            if covered(at):
                break
            grow(at, other)
    return passages


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document and version of its text the passages to remove: ``doc_id``, ``version``, ``spans`` (from, to, in characters).

    Documents overlap when they share rare lines. Each is aligned with the first
    document that holds a line, so a line in n documents makes n - 1 pairs.
    The first document is copied once for every ``LATER_PER_COPY`` later ones,
    which spreads a passage that very many documents hold over many tasks.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(own) for own, _ in rare_lines(text.as_py() for text in batch["text"])]
            rows = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
            yield pa.record_batch([pa.array(np.concatenate([*keys, np.empty(0, np.int64)])), batch["doc_id"].take(pa.array(rows))], names=["key", "doc_id"])

    # Both uses of the keys read one shuffle.
    found = keep(texts.mapInArrow(hash_lines, f"key long, doc_id {id_type}"), "line-hashes").repartition("key")
    repeated = found.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    shared = found.join(repeated, "key").where("doc_id > first_id").groupBy("doc_id", "first_id").agg(F.sum(F.col("key").bitwiseAND(255)).alias("chars"))
    pairs = keep(shared.where(F.col("chars") >= SHARED_CHARS).select("doc_id", "first_id"), "line-pairs")
    copies = keep(pairs.groupBy("first_id").agg(F.ceil(F.count(F.lit(1)) / LATER_PER_COPY).cast("int").alias("copies")), "line-copies")
    later = pairs.join(copies, "first_id").select("doc_id", "first_id", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int").alias("copy"))
    later = keep(later, "line-pairs")
    firsts = texts.withColumnRenamed("doc_id", "first_id").join(copies, "first_id")
    firsts = firsts.select("first_id", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.lit(None).cast(id_type).alias("doc_id"), "text")
    rows = firsts.unionByName(texts.join(later, "doc_id")).repartition("first_id", "copy").sortWithinPartitions("first_id", "copy", F.col("doc_id").asc_nulls_first())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, ids, versions, spans = None, [], [], [], []
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first_id, copy, doc_id, text, lines in zip(*(batch[name].to_pylist() for name in ("first_id", "copy", "doc_id")), texts, rare_lines(texts)):
                if doc_id is None:
                    if first != (first_id, copy):  # rows that repeat the first document's id hold further texts
                        first, held = (first_id, copy), []
                    order = np.argsort(lines[0], kind="stable")
                    held.append((text, (lines[0][order], lines[1][order])))
                    continue
                passages = [{"from": start, "to": end} for earlier in held for start, end in common_passages(text, lines, *earlier, min_words)]
                if passages:
                    ids.append(doc_id)
                    versions.append(xxhash.xxh64_intdigest(text, 42))
                    spans.append(passages)
            signed = [version - (1 << 64) if version >> 63 else version for version in versions]
            yield pa.record_batch([pa.array(ids, batch["doc_id"].type), pa.array(signed, pa.int64()), pa.array(spans, SPANS)], names=["doc_id", "version", "spans"])
            ids, versions, spans = [], [], []

    aligned = rows.mapInArrow(align, f"doc_id {id_type}, version long, spans array<struct<from: int, to: int>>")
    # Rows that repeat an id and its text have the same passages.
    merged = aligned.groupBy("doc_id", "version").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return keep(merged, "passages")


SPANS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, passages: str | None = "passages") -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of passages that an earlier document holds.

    A passage is a run of ``min_words`` words or more with a whole line or
    sentence in it; the document with the smallest ``doc_id`` keeps it. Unless
    ``passages`` is None, a struct column of that name is added, replacing any
    other, with the removed ``text`` and the number of ``parts`` it had. A null
    text stays null; rows with a null ``doc_id`` stay as they are; rows that
    repeat a ``doc_id`` are cleaned each by its own text.
    """
    # Every join below is by doc_id, so the texts are shuffled by it only once.
    rows = keep_by(docs.drop(passages) if passages else docs, "doc_id", "documents")
    # Overlapping passages, sorted by their start, become one.
    start = F.struct(F.array().cast("array<struct<from: int, to: int>>").alias("done"), F.lit(0).alias("end"))

    def merge(seen, span):
        begin = F.greatest(span["from"], seen["end"])
        more = F.when(span["to"] > begin, F.array(F.struct(begin.alias("from"), span["to"].alias("to")))).otherwise(F.array())
        return F.struct(F.concat(seen["done"], more).alias("done"), F.greatest(seen["end"], span["to"]).alias("end"))

    found = repeated_passages(rows, min_words).select("doc_id", "version", F.aggregate("spans", start, merge)["done"].alias("spans"))
    # As an equality the version would be a second key, and the texts would be shuffled by both.
    same_version = F.xxhash64("docs.text").bitwiseXOR(F.col("found.version")) == 0
    joined = rows.alias("docs").join(found.alias("found"), (F.col("docs.doc_id") == F.col("found.doc_id")) & same_version, "left")
    text, merged = F.col("docs.text"), F.coalesce("found.spans", F.array())
    cut = lambda span: F.substring(text, span["from"] + 1, span["to"] - span["from"])
    last = F.when(F.size(merged) > 0, F.element_at(merged, -1)["to"]).otherwise(0)
    before = F.transform(merged, lambda span, n: F.substring(text, F.when(n > 0, F.get(merged, n - 1)["to"]).otherwise(0) + 1, span["from"] - F.when(n > 0, F.get(merged, n - 1)["to"]).otherwise(0)))
    clean = F.when(F.size(merged) == 0, text).otherwise(F.concat(F.array_join(before, ""), F.substring(text, last + 1, F.length(text))))
    columns = [clean.alias(name) if name == "text" else F.col(f"docs.`{name}`") for name in rows.columns]
    if passages:
        columns.append(F.struct(F.array_join(F.transform(merged, cut), "").alias("text"), F.size(merged).alias("parts")).alias(passages))
    return joined.select(*columns)


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated passages, beside what was removed from it."""
    docs = read_parquet_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "text", F.col("passages.text").alias("removed_text"), F.col("passages.parts").alias("removed_parts"))
