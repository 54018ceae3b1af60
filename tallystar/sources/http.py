"""HTTP source: fetch a table of URLs on the executors and land the responses.

Requests are spread over tasks and fetched in Arrow batches by
``mapInPandas``; the fetch function is pluggable so tests and replays can
inject a transport. A lazy frame would fetch again on every action, so
:func:`land_payloads` writes the responses once and every later step reads
that landed table.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "url string, status_code int, body string, fetched_at timestamp_ntz"

# A batch fetcher takes the request rows and returns status_code and body per row.
BatchFetcher = Callable[[pd.DataFrame], pd.DataFrame]


# Status of a request that never got a response.
NO_RESPONSE = 0


def http_get(
    url: str, timeout: float = 30.0, retries: int = 2, wait: float = 5.0, opener: Callable = urllib.request.urlopen
) -> tuple[int, str | None]:
    """GET one URL, again after ``wait`` seconds when the network or the server fails.

    HTTP errors keep their status and body; a malformed URL, or one that never
    answers, gives ``NO_RESPONSE`` and no body.
    """
    status, body = NO_RESPONSE, None
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(wait)
        try:
            with opener(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace") if err.fp is not None else None
            if status < 500:
                break
        except (http.client.HTTPException, OSError):
            status, body = NO_RESPONSE, None
        except ValueError:
            break
    return status, body


def http_batch_fetcher(timeout: float = 30.0, retries: int = 2, wait: float = 5.0) -> BatchFetcher:
    def fetch(requests: pd.DataFrame) -> pd.DataFrame:
        results = [http_get(u, timeout, retries, wait) for u in requests["url"]]
        return pd.DataFrame({"status_code": [r[0] for r in results], "body": [r[1] for r in results]})

    return fetch


def fetch_payloads(requests: DataFrame, fetcher: BatchFetcher | None = None, num_partitions: int | None = None) -> DataFrame:
    """One response row per request row: ``url, status_code, body, fetched_at``.

    ``requests`` needs a ``url`` column; other columns are passed to the
    fetcher. Each request is fetched and handed on by itself, so ``fetched_at``
    is the UTC time of its own response and few bodies are held at once.
    """
    fetch = fetcher or http_batch_fetcher()
    spread = requests.repartition(num_partitions) if num_partitions else requests

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[at : at + 1] for whole in batches for at in range(len(whole))):
            got = fetch(batch.reset_index(drop=True))
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pd.DataFrame(
                {
                    "url": batch["url"].reset_index(drop=True),
                    "status_code": got["status_code"].astype("Int32"),
                    "body": got["body"],
                    "fetched_at": pd.Series([now] * len(batch), dtype="datetime64[us]"),
                }
            )

    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def land_payloads(spark: SparkSession, responses: DataFrame, table: str) -> DataFrame:
    """Append fetched responses to the landing table with new unique payload ids.

    Ids continue after the largest id already landed. The fetch runs exactly
    once, inside this write; the landed rows are returned read back.
    """
    start = 0
    if spark.catalog.tableExists(table):
        last = spark.table(table).agg(F.max("payload_id")).first()[0]
        start = 0 if last is None else last + 1
    landed = responses.select(
        (F.lit(start) + F.monotonically_increasing_id()).alias("payload_id"), "url", "status_code", "fetched_at", "body"
    )
    landed.write.format("parquet").mode("append").saveAsTable(table)
    return spark.table(table).where(F.col("payload_id") >= start)
