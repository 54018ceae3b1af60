import io
from urllib.error import HTTPError

import pandas as pd
import pytest
from pyspark.sql.types import DoubleType, StructType

from tallystar.plans import facts
from tallystar.plans.feed import fetch_accepted
from tallystar.sinks.jdbc import column_types
from tallystar.sources.http import NO_RESPONSE, fetch_payloads, http_get, land_payloads
from tallystar.sources.jdbc import read_province_daily_measure
from tallystar.sources.tables import read_staging, read_table_stream


def test_fetch_runs_on_executors_and_lands_once(spark):
    def _fake_transport(requests: pd.DataFrame) -> pd.DataFrame:
        # Made-up responses for the test: even ids answer 200, odd ids fail.
        ok = requests["n"] % 2 == 0
        return pd.DataFrame(
            {
                "status_code": ok.map({True: 200, False: 503}),
                "body": [('{"data": {"content": []}}' if o else None) for o in ok],
            }
        )

    spark.sql("CREATE DATABASE IF NOT EXISTS t_fetch")
    requests = spark.range(40).selectExpr("concat('https://feed.invalid/p?n=', id) AS url", "id AS n")
    landed = land_payloads(spark, fetch_payloads(requests, _fake_transport, num_partitions=4), "t_fetch.landed")
    rows = landed.collect()
    assert len(rows) == 40 and len({r.payload_id for r in rows}) == 40
    assert sum(r.status_code == 200 for r in rows) == 20
    assert all(r.fetched_at is not None for r in rows)
    more = land_payloads(spark, fetch_payloads(requests.limit(5), _fake_transport), "t_fetch.landed")
    assert min(r.payload_id for r in more.collect()) > max(r.payload_id for r in rows)
    assert spark.table("t_fetch.landed").count() == 45


def test_table_stream_reads_single_file_tables(spark, sf0001):
    stream = read_table_stream(spark, sf0001, "case_staging")
    assert stream.isStreaming and stream.columns == read_staging(spark, sf0001).columns


def test_jdbc_helpers_validate_names():
    declared = column_types(facts.PROVINCE_DAILY.schema)
    assert declared == "id BIGINT, case_id INTEGER, total DOUBLE"
    assert StructType.fromDDL(declared)["total"].dataType == DoubleType()
    with pytest.raises(ValueError):
        read_province_daily_measure(None, "jdbc:none", "case_staging", "x; DROP TABLE y")


def test_landing_one_url_again_returns_only_its_new_row(spark):
    request = spark.createDataFrame([("http://feed.test/daily",)], "url string")
    spark.sql("CREATE DATABASE IF NOT EXISTS t_again")
    answer = lambda requests: pd.DataFrame({"status_code": [200], "body": ["{}"]})
    landed = [land_payloads(spark, fetch_payloads(request, answer), "t_again.landed").collect() for _ in range(3)]
    assert [len(rows) for rows in landed] == [1, 1, 1] and len({rows[0].payload_id for rows in landed}) == 3


def test_requests_are_repeated_and_bad_urls_land_as_failures():
    tries = []

    def opener(url, timeout):
        tries.append(url)
        if url == "bad":
            raise ValueError("unknown url type")
        if url == "missing":
            raise HTTPError(url, 404, "missing", None, io.BytesIO(b"gone"))
        if len(tries) < 3:
            raise HTTPError(url, 503, "busy", None, io.BytesIO(b"busy")) if len(tries) == 1 else ConnectionResetError()
        answer = io.BytesIO(b"ok")
        answer.status = 200
        return answer

    assert http_get("http://feed.test", wait=0, opener=opener) == (200, "ok") and len(tries) == 3
    assert http_get("bad", wait=0, opener=opener) == (NO_RESPONSE, None) and len(tries) == 4
    assert http_get("missing", wait=0, opener=opener) == (404, "gone") and len(tries) == 5


def test_unusable_answers_are_asked_for_again(spark):
    # Made-up answers: one url recovers on its second try, one never does.
    def fetcher(requests):
        good = (requests["url"] == "a") & (requests["attempt"] == 1)
        body = good.map({True: '{"data": {"content": []}}', False: "<html>busy</html>"})
        return pd.DataFrame({"status_code": 200, "body": body})

    urls = spark.createDataFrame([("a",), ("b",), ("a",)], "url string")
    answers = {r.url: r.body for r in fetch_accepted(urls, fetcher).collect()}
    assert answers == {"a": '{"data": {"content": []}}', "b": "<html>busy</html>"}
    assert fetch_accepted(urls, fetcher).count() == 2
