"""The building blocks on a table other than staging: any catalog, keys and periods."""

import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.functions.dates import period
from tallystar.operators.catalog import resolve_measures
from tallystar.operators.conform import conform
from tallystar.operators.dimensions import union_distinct
from tallystar.operators.keys import with_surrogate_key
from tallystar.operators.rollup import rollup_with_ids


def _lineitem(spark, root):
    return spark.read.parquet(os.path.join(root, "lineitem.parquet"))


def test_rollup_with_a_custom_catalog(spark, sf001):
    items = _lineitem(spark, sf001).withColumn("ship_text", F.date_format("l_shipdate", "yyyy-MM-dd"))
    # A catalog of our own over lineitem's columns, ids deliberately not 1..n.
    catalog = spark.createDataFrame(
        [(7, "volume", "l_quantity"), (3, "volume", "l_linenumber"), (9, "keys", "l_partkey")],
        "id int, status_name string, status_detail string",
    )
    measures = resolve_measures(catalog, items.columns)
    keys = {"flag": F.col("l_returnflag"), "month": period("ship_text", "month")}
    got = {(r.flag, r.month, r.case_id): (r.id, r.total) for r in rollup_with_ids(items, measures, keys).collect()}
    con = duckdb.connect()
    rows = con.sql(
        f"""
        WITH l AS (SELECT l_returnflag AS flag, strftime(l_shipdate, '%Y-%m') AS month, l_quantity, l_linenumber, l_partkey
                   FROM read_parquet('{sf001}/lineitem.parquet')),
        s AS (SELECT flag, month, 3 AS case_id, CAST(sum(l_linenumber) AS DOUBLE) AS total FROM l GROUP BY 1, 2
              UNION ALL SELECT flag, month, 7, CAST(sum(l_quantity) AS DOUBLE) FROM l GROUP BY 1, 2
              UNION ALL SELECT flag, month, 9, CAST(sum(l_partkey) AS DOUBLE) FROM l GROUP BY 1, 2)
        SELECT row_number() OVER (ORDER BY flag NULLS FIRST, month NULLS FIRST, case_id), flag, month, case_id, total FROM s
        """
    ).fetchall()
    assert len(got) == len(rows)
    for rid, flag, month, case_id, total in rows:
        got_id, got_total = got[(flag, month, case_id)]
        assert got_id == rid and abs(got_total - total) <= 1e-6 * max(1.0, abs(total))


def test_surrogate_key_on_orders(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    keyed = with_surrogate_key(orders.select("o_custkey", "o_orderkey"), ["o_custkey", "o_orderkey"])
    rows = keyed.collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    by_id = [(r.o_custkey, r.o_orderkey) for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(by_id)


def test_union_distinct_and_conform_on_other_tables(spark, sf001):
    customer = spark.read.parquet(os.path.join(sf001, "customer.parquet")).select(F.col("c_nationkey").alias("k"))
    supplier = spark.read.parquet(os.path.join(sf001, "supplier.parquet")).select(F.col("s_nationkey").alias("k"))
    keys = union_distinct([customer, supplier])
    assert keys.count() == customer.union(supplier).distinct().count()
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("one", T.IntegerType())])
    out = conform(keys.withColumn("one", F.lit(1)), schema)
    assert out.schema.simpleString() == schema.simpleString()
