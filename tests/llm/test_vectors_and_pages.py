"""Neighbour search against brute force, and url verdicts, on rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from tallystar.llm import neighbours, reputation


def test_neighbours_come_close_to_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((1500, 16)).round(4)
    vectors[40:60] = vectors[40]  # ties
    rows = [(n, vector) for n, vector in enumerate(vectors.tolist())]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [float("nan")] * 16), (2030, [None] * 16), (2040, [1.0]), rows[10]]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5).collect()
    own = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        own.setdefault(row.query_id, []).append(row.vec_id)
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query in range(0, 1500, 10):
        nearness = (unit @ unit[query]).round(12)
        nearness[query] = -2
        assert len(own[query]) == 5 and query not in own[query]
        hits += len(set(own[query]) & set(np.lexsort((np.arange(1500), -nearness))[:5].tolist()))
    assert set(own) == set(range(0, 1500, 10)) and hits >= 0.9 * 5 * 150
    assert own[40] == [41, 42, 43, 44, 45] and own[50] == [40, 41, 42, 43, 44]
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(none, F.lit(True)).count() == 0


def test_rules_come_before_reputation(spark):
    urls = [
        "http://a.example.net/en/1", "http://A.NET/x", "http://x.net", "https://example.com/de/?q", "http://sub.example.com/de", "http://w.org/fr/1#a",
        "http://bad.example.org/es/", "http://good.example.org/es/", "nothing", None, "http://mynet/x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("bad.example.org", 1)] * 80 + [("good.example.org", 0)] * 80 + [("new.example.org", 1), ("mynet", None), (None, 1)]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad int")).collect()}
    assert rows == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.net", "/x", "net/", "block"),
        2: ("x.net", "", None, "allow"),
        3: ("example.com", "/de/", "example.com/de/", "block"),
        4: ("sub.example.com", "/de", None, "allow"),
        5: ("w.org", "/fr/1", "org/fr/", "allow"),
        6: ("bad.example.org", "/es/", None, "block"),
        7: ("good.example.org", "/es/", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("mynet", "/x", None, "allow"),
    }


def test_a_bad_host_is_blocked_among_few_and_many_ordinary_hosts(spark):
    for others in (20, 200):
        outcomes = [("bad.example.org", 1)] * 30 + [(f"h{n}.example.org", int(page % 4 == 0)) for n in range(others) for page in range(50)]
        hosts = spark.createDataFrame([(0, "http://bad.example.org/"), (1, "http://h1.example.org/")], "page_id long, url string")
        verdicts = {r.page_id: r.verdict for r in reputation.judge_urls(hosts, spark.createDataFrame(outcomes, "host string, bad int")).collect()}
        assert verdicts == {0: "block", 1: "allow"}


def test_names_are_registered_below_suffixes_of_several_labels(spark):
    hosts = {"a.site.co.uk:80": "site.co.uk", "co.uk": "co.uk", "x.y.example.com": "example.com", "w.shop.city.test": "shop.city.test", "mynet": "mynet"}
    rows = spark.createDataFrame([(host,) for host in hosts], "host string")
    found = rows.select("host", reputation.registered_domain(F.col("host"), ("co.uk", "city.test")).alias("domain")).collect()
    assert {row.host: row.domain for row in found} == hosts
