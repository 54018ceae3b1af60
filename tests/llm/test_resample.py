"""Resampling towards a target corpus against a plain version, on rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallystar.llm import resample


def plain(docs, target, percent):
    """What the operator returns, computed text by text."""

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    s = Counter(b for _, text in docs for b in buckets(text)[1])
    t = Counter(b for text in target for b in buckets(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows, able = [], []
    for doc_id, text in docs:
        n_words, own = buckets(text)
        weight, score = sum(map(gain, own)), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            able += [(-score, doc_id)] if n_words >= 20 else []
        rows.append((doc_id, len(own), weight, score))
    drawn = sorted(able)[: len(able) * percent // 100]
    return rows, [(doc_id, rank) for rank, (_, doc_id) in enumerate(drawn, 1)]


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_weights_and_ranks_equal_a_plain_version(spark, monkeypatch, percent):
    monkeypatch.setattr(resample, "BLOCK_WORDS", 50)  # long texts are read in several blocks
    rng = random.Random(7)
    words = ["Haus", "été", "漢字", "x1", "the", "of", "a", "B", "it's", "end.\n"]
    docs = [(n, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 90, 400])))) for n in range(1, 700)]
    docs += [(700, None), (701, ""), (702, "-- !"), (None, "no id " * 20), (703, docs[5][1]), (704, docs[5][1])]
    target = ["the of a B", None, "", "été the of"]
    frame = spark.createDataFrame([(*doc, "x", 1) for doc in docs], "doc_id long, text string, score string, rank int").repartition(5)
    got = resample.resample(frame, spark.createDataFrame([(text,) for text in target], "text string"), percent).collect()
    rows, drawn = plain(docs, target, percent)
    assert Counter(tuple(row)[:4] for row in got) == Counter(rows)
    assert sorted((row.rank, row.doc_id) for row in got if row.rank) == [(rank, doc_id) for doc_id, rank in drawn]


def test_equal_scores_are_ranked_by_id_across_segments(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS score").repartition(7)
    got = sorted((row["rank"], row.doc_id) for row in resample.rank_highest(rows, 70, segments=16).collect() if row["rank"])
    assert got == list(enumerate([*range(1, 1000, 2), *range(0, 400, 2)], 1))


def test_empty_tables_draw_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(docs, docs.select("text")).count() == 0
    some = resample.resample(spark.createDataFrame([(1, "a b")], docs.schema), docs.select("text")).collect()
    assert [(row.n_features, row["rank"]) for row in some] == [(3, None)]
    assert np.isfinite(some[0].score)
