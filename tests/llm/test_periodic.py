"""Periodic runs against a search of all stretches, on words made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from tallystar.llm import periodic


def all_runs(words):
    """Every run, found by trying each period at each place."""
    n, stretches = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                stretches.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in stretches.items())


def made_up(rng):
    """Words from a small or large vocabulary with some repeated stretches in between."""
    words, letters = [], "abcdefgh"[: rng.randint(1, 8)]
    for _ in range(rng.randint(0, 6)):
        words += rng.choices(letters, k=rng.randint(0, 60))
        words += (rng.choices(letters, k=rng.randint(1, 30)) * 9)[: rng.randint(0, 200)]
    return words


def test_runs_equal_those_of_a_full_search(monkeypatch):
    monkeypatch.setattr(periodic, "PAIRS_AT_ONCE", 50)
    rng = random.Random(3)
    for _ in range(400):
        words = made_up(rng)
        codes = np.array([ord(word) - 96 for word in words], np.int64)
        assert [tuple(run) for run in periodic.periodic_runs(codes).tolist()] == all_runs(words), words


def test_common_extensions_equal_direct_comparison():
    rng = np.random.default_rng(1)
    codes = np.tile(rng.integers(1, 4, 40), 30)[:1100]
    codes[[300, 777]] = 9
    a, b = rng.integers(0, 1101, (2, 4000))
    a, b = a[a != b], b[a != b]
    agree = [next((k for k in range(1101) if max(i, j) + k >= 1100 or codes[i + k] != codes[j + k])) for i, j in zip(a, b)]
    assert periodic.CommonExtensions(codes).lengths(a, b).tolist() == agree


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    rows = [(n, rng.choice([" ", "\n\t"]).join(made_up(rng))) for n in range(60)]
    return [*rows, (60, None), (61, ""), (62, " \n"), (None, "no id " * 9), (5, rows[5][1]), (63, "ü é " * 7), (64, "x" * 100_000)]


def test_summary_and_collapsed_text(spark, texts, monkeypatch):
    monkeypatch.setattr(periodic, "BLOCK_BYTES", 64)
    docs = spark.createDataFrame([(*row, "a", 0) for row in texts], "doc_id long, text string, runs string, n_words int").repartition(4)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in texts:
        words = (text or "").replace(" ", "\x01").split()
        words = [word.replace("\x01", " ") for word in words]
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        milli = 1000 * top[1] // top[2] if runs else None
        rest = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected.append((doc_id, len(runs), *top, milli, digest("".join("%d,%d,%d\n" % run for run in runs)), digest(rest)))
    got = [tuple(row) for row in periodic.summarise_runs(periodic.find_periodic_runs(docs)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0
