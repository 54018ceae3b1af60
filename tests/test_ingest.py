import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tallystar.functions.json import field_text
from tallystar.operators.catalog import resolve_measures, standard_catalog, STANDARD_CATALOG
from tallystar.plans import ingest
from tallystar.sources.tables import read_payloads

COLUMNS = [d for _, _, d in STANDARD_CATALOG]


@pytest.fixture(scope="module")
def measures(spark):
    return resolve_measures(standard_catalog(spark), COLUMNS + ["tanggal"])


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_rejects_and_audit_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    p = read_payloads(spark, root)
    assert_same_rows(ingest.payload_rejects(p), ingest.PAYLOAD_REJECTS_SQL, root)
    assert_same_rows(ingest.payload_audit(p), ingest.PAYLOAD_AUDIT_SQL, root)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_records_staging_and_quarantine_match_sql(spark, request, root_name, measures):
    root = request.getfixturevalue(root_name)
    p = read_payloads(spark, root)
    assert_same_rows(ingest.json_records(p, measures), ingest.JSON_RECORDS_SQL, root)
    assert_same_rows(ingest.stage_records(p, measures), ingest.STAGE_FEED_SQL, root)
    assert_same_rows(ingest.measure_quarantine(p, measures), ingest.MEASURE_QUARANTINE_SQL, root)


def _payloads(spark, bodies):
    rows = [(i, f"u{i}", status, None, body) for i, (status, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id long, url string, status_code int, fetched_at timestamp_ntz, body string")
    return df.withColumn("fetched_at", F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"))


def test_classification_edge_cases(spark):
    # Made-up response bodies covering each reject reason.
    bodies = [
        (500, '{"data": {"content": []}}'),
        (200, None),
        (200, "<html><body>busy</body></html>"),
        (200, '{"data": {"content": [{"a": 1}'),
        (200, '{"data": {"content": []}} trailing'),
        (200, '{"data": {"content": [1]}}]'),
        (200, '[{"data": {"content": []}}]'),
        (200, '{"data": null}'),
        (200, '{"data": {"content": {"a": 1}}}'),
        (200, '{"x": 1}'),
        (200, "null"),
        (200, '  {"data": {"content": []}}  \n'),
        (200, '{"data": {"content": [{"kode_prov": 32}, 7]}}'),
        (200, '{"data": {"content": null}}'),
        (200, '{"data": [{"content": []}]}'),
        (200, '\t{"data": {"content": [{}]}}\r\n'),
    ]
    out = {r.payload_id: (r.outcome, r.records) for r in ingest.payload_audit(_payloads(spark, bodies)).collect()}
    assert [out[i][0] for i in range(len(bodies))] == [
        "http_status", "not_json", "not_json", "not_json", "not_json", "not_json",
        "no_content", "no_content", "no_content", "no_content", "no_content",
        "accepted", "accepted", "no_content", "no_content", "accepted",
    ]
    assert out[11][1] == 0 and out[12][1] == 2


def test_record_typing_rules(spark, measures):
    # Made-up feed record exercising number, text and junk spellings.
    body = (
        '{"data": {"content": [{"tanggal": "2021-01-05", "kode_prov": 32, "kode_kab": "0032 ", '
        '"confirmation_sembuh": " 7 ", "confirmation_meninggal": "-", "probable_diisolasi": "3.5", '
        '"suspect_diisolasi": -4, "suspect_discarded": "+2", "probable_meninggal": true, "meta": {"src": "x"}, '
        '"closecontact_dikarantina": 3.0, "closecontact_discarded": 1e3, "closecontact_meninggal": 12, '
        '"updated_at": "2021-01-06T10:00:00Z"}, 5]}}'
    )
    p = _payloads(spark, [(200, body)])
    rows = ingest.stage_records(p, measures).orderBy("payload_id").collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.kode_prov, r.kode_kab, r.confirmation_sembuh, r.confirmation_meninggal) == ("32", "0032 ", 7, None)
    assert (r.probable_diisolasi, r.suspect_diisolasi, r.suspect_discarded, r.probable_meninggal) == (None, -4, 2, None)
    assert r.meta_src == "x" and str(r.updated_at) == "2021-01-06 10:00:00"
    assert all(v is None for k, v in rows[1].asDict().items() if k != "payload_id")
    bad = sorted((q.measure, q.raw_value) for q in ingest.measure_quarantine(p, measures).collect())
    assert (r.closecontact_dikarantina, r.closecontact_discarded, r.closecontact_meninggal) == (None, None, 12)
    assert bad == [
        ("closecontact_dikarantina", "3"), ("closecontact_discarded", "1000"),
        ("confirmation_meninggal", "-"), ("probable_diisolasi", "3.5"), ("probable_meninggal", "true"),
    ]


def test_latest_accepted_fetch_wins(spark, measures):
    rows = [
        (1, "u", 200, "2021-01-01 00:00:00", '{"data": {"content": [{"tanggal": "old"}]}}'),
        (2, "u", 200, "2021-01-02 00:00:00", '{"data": {"content": [{"tanggal": "new"}, {"tanggal": "new"}]}}'),
        (3, "u", 500, "2021-01-03 00:00:00", '{"data": {"content": [{"tanggal": "err"}]}}'),
        (4, "v", 200, "2021-01-02 00:00:00", '{"data": {"content": [{"tanggal": "v1"}]}}'),
        (5, "v", 200, "2021-01-02 00:00:00", '{"data": {"content": [{"tanggal": "v2"}]}}'),
    ]
    p = spark.createDataFrame(rows, "payload_id long, url string, status_code int, fetched_at string, body string")
    p = p.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    got = sorted((r.payload_id, r.tanggal) for r in ingest.stage_records(p, measures).collect())
    assert got == [(2, "new"), (2, "new"), (5, "v2")]


def test_json_flatten_infers_nested_leaves(spark):
    rows = [(1, "u", 200, None, '{"data": {"content": [{"a": "x", "meta": {"src": "s", "rev": 2}}, {"a": 1, "b": true}]}}')]
    p = spark.createDataFrame(rows, "payload_id long, url string, status_code int, fetched_at timestamp_ntz, body string")
    flat = ingest.json_flatten(p)
    assert {"payload_id", "position", "a", "b", "meta.src", "meta.rev"} <= set(flat.columns)
    got = {r["position"]: r for r in flat.collect()}
    assert got[0]["meta.src"] == "s" and got[1]["b"] is True


def test_upsert_replaces_district_days(spark):
    schema = "tanggal string, kode_kab string, v long"
    old = spark.createDataFrame([("d1", "k", 1), ("d1", "k", 2), ("d2", "k", 3), (None, "k", 4), ("d1", None, 5)], schema)
    new = spark.createDataFrame([("d1", "k", 10), (None, "k", 11)], schema)
    once = ingest.upsert_staging(old, new)
    got = sorted(once.collect(), key=lambda r: r.v)
    assert [r.v for r in got] == [3, 5, 10, 11]
    twice = ingest.upsert_staging(once, new)
    assert sorted(r.v for r in twice.collect()) == [3, 5, 10, 11]


def test_each_body_is_parsed_once_per_pass(spark, sf0001, measures):
    p = read_payloads(spark, sf0001)

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert parses(ingest.explode_records(p)) == 1
    assert parses(ingest.json_records(p, measures)) == 1
    # The used payloads are chosen from one classification, then only their bodies are parsed again.
    assert parses(ingest.stage_records(p, measures)) == 2


def test_json_flatten_round_trips_the_declared_fields(spark, sf001, measures):
    p = read_payloads(spark, sf001)
    flat = ingest.json_flatten(p)
    texts = ingest.json_records(p, measures)
    keys = [k for k in texts.columns if k in flat.columns and k not in ("payload_id", "position")]
    assert {"tanggal", "kode_prov", "confirmation_sembuh"} <= set(keys) and "meta.src" in flat.columns
    left = flat.select("payload_id", "position", *[F.col(f"`{k}`").cast("string").alias(k) for k in keys],
                       F.col("`meta.src`").cast("string").alias("meta_src"))
    right = texts.select("payload_id", "position", *keys, "meta_src")
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_staging_to_envelopes_to_staging_round_trip(spark, odd, measures):
    from tallystar.sources.tables import read_staging

    staging = read_staging(spark, odd).withColumn("updated_at", F.date_trunc("second", "updated_at").cast("timestamp_ntz"))
    cols = [c for c in staging.columns if c not in ("meta_src", "updated_at")]
    record = F.struct(
        *[F.col(c) for c in cols],
        F.struct(F.col("meta_src").alias("src")).alias("meta"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("updated_at"),
    )
    # One envelope per district and report date, built from the staging rows themselves.
    envelopes = (
        staging.groupBy(F.concat_ws("/", F.coalesce("kode_kab", F.lit("?")), F.coalesce("tanggal", F.lit("?"))).alias("url"))
        .agg(F.collect_list(record).alias("content"))
        .select(
            F.xxhash64("url").alias("payload_id"),
            "url",
            F.lit(200).alias("status_code"),
            F.lit("2021-02-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
            F.to_json(F.struct(F.struct(F.col("content").alias("content")).alias("data"))).alias("body"),
        )
    )
    back = ingest.stage_records(envelopes, measures).drop("payload_id")
    assert back.count() == staging.count()
    assert back.exceptAll(staging).count() == 0 and staging.exceptAll(back).count() == 0


def test_repeated_keys_and_exponents_are_ordinary_json(spark):
    # A made-up record that repeats a key and writes whole numbers with exponents.
    body = '{"data": {"content": [{"tanggal": "x", "tanggal": "2020-03-01", "kode_prov": 1e7, "kode_kab": 1e20, "nama_kab": "1.0E7"}]}}'
    payloads = spark.createDataFrame([(1, "u", 200, body)], "payload_id long, url string, status_code int, body string").selectExpr(
        "payload_id", "url", "status_code", "timestamp_ntz'2020-03-02 00:00:00' AS fetched_at", "body"
    )
    parsed = ingest.classify(payloads).first()
    assert parsed.outcome == "accepted"
    text = lambda name: field_text(F.col("content")[0], f"$.{name}")
    row = ingest.classify(payloads).select(text("kode_prov").alias("a"), text("kode_kab").alias("b"), text("nama_kab").alias("c")).first()
    assert tuple(row) == ("10000000", "100000000000000000000", "1.0E7")


def test_flatten_takes_any_new_field(spark):
    # Made-up records with names that clash or need quoting.
    record = {"position": 7, "Note": "a", "note": "b", "gone": None, "a`b": 1, "a:b c": 2, "VOID": 3, "meta": {"src": "x"}, "meta.src": "y"}
    body = json.dumps({"data": {"content": [record]}})
    at = dt.datetime(2021, 1, 1)
    p = spark.createDataFrame([(1, "u", 200, at, body)], "payload_id long, url string, status_code int, fetched_at timestamp_ntz, body string")
    (row,) = ingest.json_flatten(p).collect()
    got = row.asDict()
    assert got.pop("payload_id") == 1 and got.pop("position") == 0
    assert got == {"position_2": 7, "Note": "a", "note_2": "b", "gone": None, "a`b": 1, "a:b c": 2, "VOID": 3, "meta.src": "x", "meta.src_2": "y"}


def test_numbers_are_printed_as_plain_decimals(spark):
    cases = {"1e33": "1" + "0" * 33, "1e-7": "0.0000001", "1.23456785e7": "12345678.5", "-1.25E-10": "-0.000000000125", "3.0": "3", "1.50": "1.5", '"1.0E7"': "1.0E7"}
    rows = spark.createDataFrame([(json, f'{{"a": {json}}}') for json in cases], "json string, record string").withColumn("v", F.parse_json("record"))
    assert {row.json: row.text for row in rows.select("json", field_text(F.col("v"), "$.a").alias("text")).collect()} == cases
