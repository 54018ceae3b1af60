"""Requests are spread over tasks, however few there are."""

import pandas as pd
from pyspark import TaskContext

from tallystar.plans import feed


def test_few_urls_are_fetched_by_many_tasks(spark):
    def answer(requests: pd.DataFrame) -> pd.DataFrame:
        # Made-up answers that tell which task asked.
        return pd.DataFrame({"status_code": 200, "body": [str(TaskContext.get().partitionId())] * len(requests)})

    urls = spark.createDataFrame([(f"https://example.org/{n}",) for n in range(100)], "url string")
    rows = feed.fetch_accepted(urls, answer, retries=0, tasks=8).collect()
    assert len(rows) == 100 and len({row.body for row in rows}) == 8
