"""Repeated passages and the lines that reveal them, on texts made up for these tests."""

import random
import re

import pytest

from tallystar.llm import lines


def plain_lines(text):
    """Every beginning of a line with what follows it, found character by character."""
    starts = [0, *(found.end() for found in re.finditer(r"[\n。！？、，]|[.!?,;:] |\b\w{10,} ", text))]
    ends = [*starts[1:], len(text)]
    for start in starts:
        end = next((end for end in ends if end - start >= lines.LINE_CHARS), None)
        if end is not None:
            yield text[start : min(end, start + lines.LINE_BEGIN)].rstrip(), start


def test_equal_lines_have_equal_keys(monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 300)
    rng = random.Random(4)
    parts = ["a long_word_é ", "b. ", "c, ", "d ", "\n", "  ", "日本。", "　", "\0", " ;", "x" * 300, "\U0001F600"]
    texts = ["", " ends with a stop.", *("".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(500))]
    key_of, line_of = {}, {}
    for text, (keys, places) in zip(texts, lines.rare_lines(texts), strict=True):
        expected = list(plain_lines(text))
        assert places.tolist() == [at for _, at in expected]
        for (line, _), key in zip(expected, keys.tolist()):
            assert key_of.setdefault(line, key) == key and line_of.setdefault(key, line) == line
            assert key & 255 == len(line)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(6)
    return lambda n: " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 12))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def test_passages_of_an_earlier_document_go(spark, prose):
    first, second, short = prose(60), prose(50), prose(30)
    texts = [
        (1, f"{prose(20)} {first} {prose(9)} {short} {second}"),
        (2, f"START {second} MIDDLE {first} {short} END"),
        (3, f"{short} {prose(70)}"),
        (4, None),
        (2, "another text of the same id"),
        (None, f"no id {first}"),
    ]
    docs = spark.createDataFrame([(*row, "kept") for row in texts], "doc_id long, text string, spans string").repartition(3)
    got = {(row.doc_id, row.text, row.spans, row.passages.parts) for row in lines.drop_repeated_passages(docs).collect()}
    expected = {(n, text, "kept", 0) for n, text in texts} - {(2, texts[1][1], "kept", 0)}
    assert got - expected == {(2, f"START  MIDDLE {short} END", "kept", 2)} and expected < got


def test_texts_are_not_shuffled_again_for_the_result(spark, prose, capsys):
    docs = spark.createDataFrame([(n, prose(50)) for n in range(20)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines.drop_repeated_passages(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert not [table.name for table in spark.catalog.listTables("default") if table.name.startswith("kept_")]
