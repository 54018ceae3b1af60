"""Failed task attempts are retried without losing or repeating rows."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))

SCRIPT = textwrap.dedent(
    """
    import os, sys
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    sys.path.insert(0, sys.argv[1])
    from tallystar.sources.http import fetch_payloads, land_payloads

    scratch = sys.argv[2]
    # local[2,3]: two cores, a task may fail up to three times.
    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", os.path.join(scratch, "wh")).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def flaky(requests: pd.DataFrame) -> pd.DataFrame:
        # Made-up transport for the test: the first attempt of every task dies mid-way.
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("connection reset")
        return pd.DataFrame({"status_code": [200] * len(requests), "body": ["{}"] * len(requests)})

    spark.sql("CREATE DATABASE d")
    requests = spark.range(50).selectExpr("concat('https://feed.invalid/', id) AS url")
    landed = land_payloads(spark, fetch_payloads(requests, flaky, num_partitions=4), "d.landed").collect()
    assert len(landed) == 50, len(landed)
    assert len({r.url for r in landed}) == 50
    assert len({r.payload_id for r in landed}) == 50

    from pyspark.sql import functions as F
    from tallystar.plans import warehouse
    from tallystar.sources.tables import read_catalog, read_staging

    root = sys.argv[3]
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "ck"))

    @F.udf("string")
    def flaky_code(code):
        # The first attempt of every task that reads staging fails.
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return code

    staging, catalog = read_staging(spark, root), read_catalog(spark, root)
    clean = sorted(map(tuple, warehouse.refresh(spark, staging, catalog, "clean").collect()), key=repr)
    shaky = staging.withColumn("kode_prov", flaky_code("kode_prov"))
    retried = sorted(map(tuple, warehouse.refresh(spark, shaky, catalog, "retried").collect()), key=repr)
    assert clean == retried, (clean, retried)
    print("RETRIES-OK")
    """
)


def test_fetch_and_refresh_survive_failed_attempts():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    script = os.path.join(scratch, "retry_check.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    out = subprocess.run(
        [sys.executable, script, REPO, scratch, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "RETRIES-OK" in out.stdout, out.stderr[-3000:]
