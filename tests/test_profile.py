"""The field profile against a walk over the parsed records in plain Python."""

import json
from collections import Counter

import pytest

from tallystar.operators.catalog import STANDARD_CATALOG, catalog_measures, standard_catalog
from tallystar.plans import ingest, profile
from tallystar.sources.tables import read_catalog, read_payloads

KNOWN = {*ingest.TEXT_FIELDS, "updated_at", "meta.src", *(detail for _, _, detail in STANDARD_CATALOG)}


def walk(record, prefix=""):
    for key, value in record.items():
        if isinstance(value, dict) and value:
            yield from walk(value, f"{prefix}{key}.")
        else:
            kinds = {str: "strings", bool: "booleans", int: "numbers", float: "numbers", type(None): "nulls"}
            yield prefix + key, kinds.get(type(value), "others")


def plain_profile(bodies):
    records = [record for body in bodies for record in json.loads(body)["data"]["content"] if isinstance(record, dict)]
    counts = Counter(pair for record in records for pair in walk(record))
    rows = []
    for field in {field for field, _ in counts} | KNOWN:
        own = [counts[field, name] for name in profile.JSON_TYPES]
        rows.append((field, field in KNOWN, *own, len(records) - sum(own)))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profile_of_the_feed(spark, folder, request):
    root = request.getfixturevalue(folder)
    payloads = read_payloads(spark, root)
    got = profile.feed_field_profile(payloads, catalog_measures(read_catalog(spark, root))).collect()
    assert sorted(map(tuple, got)) == plain_profile([row.body for row in ingest.used_payloads(payloads).collect()])


def test_nested_repeated_and_empty_fields(spark):
    # Made-up records with every JSON type, repeated keys and objects at several depths.
    content = (
        '[{"a": 1, "a": "x", "m": {"n": {"o": [1, {"p": 2}], "q": {}}, "r": null}, "Tanggal": 1.5e3, "big": 123456789012345678901234567890},'
        ' {"a": true, "m": {}, "m.r": false}, {}, {"a": null, "m": "text", "": 0}, 7, null, [1]]'
    )
    body = f'{{"data": {{"content": {content}}}}}'
    empty = '{"data": {"content": []}}'
    schema = "payload_id long, url string, status_code int, fetched_at timestamp_ntz, body string"
    frame = spark.createDataFrame([(1, "u", 200, None, body), (2, "v", 200, None, empty)], schema).selectExpr("* except (fetched_at)", "timestamp_ntz'2021-01-01' AS fetched_at")
    measures = catalog_measures(standard_catalog(spark))
    assert sorted(map(tuple, profile.feed_field_profile(frame, measures).collect())) == plain_profile([body])
    assert sorted(map(tuple, profile.feed_field_profile(frame.where("payload_id = 2"), measures).collect())) == plain_profile([])
