"""The quality classifier on texts made up for these tests."""

import random

import numpy as np
import pytest

from tallystar.llm import quality


def text(rng, good):
    """Made-up prose, or junk of one of three kinds."""
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 9))) for _ in range(rng.randint(15, 200))]
    if good:
        return " ".join(w.capitalize() + "." if rng.random() < 0.1 else w for w in words)
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:2] * 60), " | ".join(f"{w}%%%" for w in words)])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return [(n, text(rng, n % 5 > 0), int(n % 5 > 0)) for n in range(800)]


def test_texts_without_a_label_are_told_apart(spark, rows):
    docs = spark.createDataFrame([(n, t, "x", 0.0) for n, t, _ in rows], "doc_id long, text string, stats string, score double").repartition(3)
    odd = spark.createDataFrame([(9001, None, "x", 0.0), (9002, "", "x", 0.0), (None, "no id", "x", 0.0), (9003, "ab " * 500_000, "x", 0.0), (1, rows[1][1], "x", 0.0)], docs.schema)
    labels = spark.createDataFrame([(n, q) for n, _, q in rows if n % 2] + [(None, 1), (2, None), (4, 7)], "doc_id long, quality int")
    got = quality.score_quality(docs.union(odd), labels).collect()
    assert len(got) == len(rows) + 5 and all(0 <= row.score <= 1 for row in got)
    score = {row.doc_id: row.score for row in got}
    right = [(score[n] >= quality.THRESHOLD) == bool(q) for n, _, q in rows if n % 2 == 0]
    assert np.mean(right) > 0.98
    assert score[9001] == score[9002] and score[9003] < quality.THRESHOLD


def test_scores_equal_the_densities_of_two_normal_distributions(spark, rows):
    stats = quality.describe(spark.createDataFrame([(n, t) for n, t, _ in rows], "doc_id long, text string"))
    labelled = stats.join(spark.createDataFrame([(n, q) for n, _, q in rows], "doc_id long, label int"), "doc_id")
    got = {row.doc_id: row.score for row in quality.score_statistics(stats, quality.fit(labelled)).collect()}
    data = {row.doc_id: (np.array(row.stats), row.label) for row in labelled.collect()}
    every = np.array([x for x, _ in data.values()])
    density = []
    for label in (0, 1):
        own = np.array([x for x, q in data.values() if q == label])
        d = own.shape[1]
        cov = ((len(own) * np.cov(own.T, bias=True)) + d * np.diag(every.var(axis=0))) / (len(own) + d)
        off = every - own.mean(axis=0)
        density.append(np.log((len(own) + 0.5) / (len(every) + 1)) - np.linalg.slogdet(cov)[1] / 2 - (off @ np.linalg.inv(cov) * off).sum(axis=1) / 2)
    expected = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
    assert np.allclose([got[n] for n in data], expected, atol=1e-6)


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_without_labels_of_both_kinds_every_text_has_a_score(spark, rows, known):
    docs = spark.createDataFrame([(n, t) for n, t, _ in rows[:20]], "doc_id long, text string")
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    assert all(0 <= row.score <= 1 for row in quality.score_quality(docs, labels).collect())
    assert quality.score_quality(docs.limit(0), labels).count() == 0
