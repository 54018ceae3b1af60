"""Compare Spark results with DuckDB statements over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

FEED_TABLES = ("case_staging", "case_catalog", "feed_payloads")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def assert_same_rows(df, sql: str, root: str):
    """The Spark frame and the DuckDB statement return the same multiset of rows."""
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    cg, ce = Counter(got), Counter(exp)
    assert len(got) == len(exp), (len(got), len(exp))
    assert cg == ce, (list((cg - ce).items())[:5], list((ce - cg).items())[:5])
