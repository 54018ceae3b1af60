"""Periodic runs of words: stretches in which the same few words follow each other again and again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.store import texts_of

# A run repeats its period at least so often and has at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6

# Every difference modulo COVER_SIZE lies between two of these residues.
COVER_SIZE, COVER = 13, (0, 1, 3, 9)
# So many words are compared at least before two positions meet the samples.
FEW_WORDS = 4
# Pairs of grid points compared at once, and bytes of a text split at once.
PAIRS_AT_ONCE, BLOCK_BYTES = 1 << 18, 1 << 20

IN_COVER = np.isin(np.arange(COVER_SIZE), COVER)
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shifts() -> np.ndarray:
    """For residues a and b, the least shift from ``FEW_WORDS`` on after which both lie in the cover."""
    a, b, shift = np.ogrid[:COVER_SIZE, :COVER_SIZE, FEW_WORDS : FEW_WORDS + COVER_SIZE]
    return (IN_COVER[(a + shift) % COVER_SIZE] & IN_COVER[(b + shift) % COVER_SIZE]).argmax(axis=2) + FEW_WORDS


SHIFTS = _shifts()


def _names(keys: np.ndarray) -> np.ndarray:
    """Ranks of the keys, equal for equal ones."""
    return np.unique(keys, return_inverse=True)[1]


class CommonExtensions:
    """How far the words from two positions on agree, for many pairs of positions at once.

    Only suffixes at positions in a difference cover are sorted, by blocks of
    ``COVER_SIZE`` words. Two positions are compared word by word until both lie
    in the cover; from there the answer is the least common prefix between their
    ranks, from a sparse table. Where no pair gets that far nothing is sorted.
    """

    def __init__(self, codes: np.ndarray):
        """``codes`` are numbers from 1, equal for equal words."""
        self.size = len(codes)
        self.codes = np.concatenate([codes, np.zeros(2 * COVER_SIZE + FEW_WORDS, codes.dtype)])
        self.table = None

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and ``b`` on agree, ``most`` at most."""
        agreed, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(most.max(initial=0)):
            going = going[(step < most[going]) & (self.codes[a[going] + step] == self.codes[b[going] + step])]
            if not len(going):
                break
            agreed[going] += 1
        return agreed

    def _sort_samples(self) -> None:
        """Rank the sampled suffixes, with a sparse table of the blocks that neighbours in rank share."""
        # Samples of one residue follow each other, so that the next block of a sample is the next entry. The
        # last block of each residue reaches beyond the end of the text, which no other block does at that place.
        parts = [np.arange(residue, self.size + 1, COVER_SIZE) for residue in COVER]
        self.first = np.zeros(COVER_SIZE, np.int64)
        self.first[list(COVER)] = np.cumsum([0, *map(len, parts)])[:-1]
        starts = np.concatenate(parts)
        names, base = np.zeros(len(starts), np.int64), int(self.codes.max(initial=0)) + 1
        for step in range(COVER_SIZE):
            names = _names(names * base + self.codes[starts + step])
        levels, width = [names], 1
        while levels[-1].max() + 1 < len(starts):
            after = np.zeros(len(starts), np.int64)
            after[:-width] = levels[-1][width:] + 1
            levels.append(_names(levels[-1] * (len(starts) + 1) + after))
            width *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for level in reversed(range(len(levels) - 1)):
            same = levels[level][a] == levels[level][b]
            for counted in (shared, a, b):
                counted[same] += 1 << level
        self.table = [shared]
        while len(self.table[-1]) > 1 << (len(self.table) - 1):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _blocks_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ranks = [self.rank[self.first[at % COVER_SIZE] + at // COVER_SIZE] for at in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(a), np.int64)
        for each in np.unique(level):
            own = level == each
            shared[own] = np.minimum(self.table[each][low[own]], self.table[each][high[own] - (1 << each)])
        return shared

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from each ``a`` and ``b`` (another position) on agree."""
        shifts = SHIFTS[a % COVER_SIZE, b % COVER_SIZE]
        agreed = self._compare(a, b, shifts)
        met = np.flatnonzero(agreed == shifts)
        if len(met):
            if self.table is None:
                self._sort_samples()
            a, b = a[met] + shifts[met], b[met] + shifts[met]
            blocks = self._blocks_shared(a, b) * COVER_SIZE
            agreed[met] += blocks + self._compare(a + blocks, b + blocks, np.full(len(met), COVER_SIZE))
        return agreed


def periodic_runs(codes: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of every run of a sequence of word codes, by start, then period.

    A run cannot be extended by a neighbouring word, has at least ``MIN_WORDS``
    words and at least ``MIN_REPEATS`` periods. For each period p, words p apart
    are compared on a grid so wide that every run of this period has a point of
    it; the points of all periods form a harmonic sum, n log n. From each point
    that agrees, common extensions to both sides give the whole run.
    """
    n = len(codes)
    periods = np.arange(1, n // MIN_REPEATS + 1) if n >= MIN_WORDS else np.empty(0, np.int64)
    spacing = (MIN_REPEATS - 1) * periods
    ends = np.cumsum((n - periods - 1) // spacing + 1)
    ahead, back, found = CommonExtensions(codes), CommonExtensions(codes[::-1]), [np.empty((0, 3), np.int64)]
    for at in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        point = np.arange(at, min(at + PAIRS_AT_ONCE, ends[-1]))
        row = np.searchsorted(ends, point, "right")
        period = periods[row]
        left = (ends[row] - 1 - point) * spacing[row]
        agree = codes[left] == codes[left + period]
        left, period = left[agree], period[agree]
        right = left + period + ahead.lengths(left, left + period)
        start = left - back.lengths(n - left, n - left - period)
        length = right - start
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.column_stack([start, length, period])[long])
    runs = np.concatenate(found)
    # A run is met under multiples of its period too, always as the same stretch.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, some at a time."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def _runs_and_rest(text: bytes) -> tuple[np.ndarray, int, bytes]:
    """The runs of a text, how many words it has, and the words that stay when each run keeps its first period only."""
    known: dict[bytes, int] = {}
    codes = np.concatenate([np.empty(0, np.int64), *(np.array([known.setdefault(word, len(known) + 1) for word in words], np.int64) for words in _word_blocks(text))])
    runs = periodic_runs(codes)
    if not len(runs):
        return runs, len(codes), b" ".join(b" ".join(words) for words in _word_blocks(text) if words)
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    stays = iter((np.cumsum(covered) == 0).tolist())
    kept = (b" ".join(compress(words, stays)) for words in _word_blocks(text))
    return runs, len(codes), b" ".join(part for part in kept if part)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run reduced to its first period.

    Words are separated by white space of ASCII and compared exactly. Returns
    ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words and
    ``period``, by start, then period) and ``collapsed``, the remaining words
    joined by one blank. Null and empty texts have no words. Every row is
    treated on its own, repeated ids too.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_runs_and_rest(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *(len(runs) for runs, _, _ in found)]).astype(np.int32)
            columns = np.concatenate([np.empty((0, 3), np.int64), *(runs for runs, _, _ in found)]).T
            runs = pa.StructArray.from_arrays([pa.array(column) for column in columns], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(ends), runs)
            sizes, rest = pa.array([n for _, n, _ in found], pa.int64()), pa.array([text for _, _, text in found], pa.binary())
            yield pa.record_batch([batch["doc_id"], sizes, lists, rest], names=["doc_id", "n_words", "runs", "collapsed"])

    texts = texts_of(docs).withColumn("text", F.col("text").cast("binary"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return texts.mapInArrow(find, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """One short row per document: how many runs, the one that repeats most often, and digests of all runs and of the rest.

    ``exponent_milli`` is the length in thousandths of the period. Ties go to the
    smaller start, then period. Without runs the four columns of that run are null.
    """
    order = lambda run: F.struct((run["length"] / run["period"]).alias("times"), -run["start"], -run["period"], run.alias("run"))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    top = F.array_max(F.transform("runs", order))["run"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(top[name].alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
