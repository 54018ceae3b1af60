"""The same write modes against a JDBC database.

Spark's JDBC writer declares no primary key, so uniqueness of fact ids comes
from the dense-id assignment, not from the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallystar.operators.conform import conform
from tallystar.sinks.modes import APPEND, RECREATE, RELOAD, REPLACE

_JDBC_TYPES = {
    T.LongType(): "BIGINT",
    T.IntegerType(): "INTEGER",
    T.DoubleType(): "DOUBLE",
}


def column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` text for a declared schema; the dialect chooses the type of text columns."""
    typed = [f for f in schema.fields if f.dataType != T.StringType()]
    return ", ".join(f"{f.name} {_JDBC_TYPES.get(f.dataType, f.dataType.simpleString().upper())}" for f in typed)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table`` over JDBC in one of the four modes.

    ``replace`` drops and recreates the table from the rows, ``reload``
    truncates and keeps the definition, ``recreate`` drops and creates it with
    the declared column types, ``append`` inserts by column name.
    """
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    writer_df = df
    if mode == REPLACE:
        spark_mode = "overwrite"
    elif mode == RELOAD:
        spark_mode, opts["truncate"] = "overwrite", "true"
    elif mode == RECREATE:
        if schema is None:
            raise ValueError("recreate needs a declared schema")
        writer_df = conform(df, schema)
        spark_mode, opts["createTableColumnTypes"] = "overwrite", column_types(schema)
    elif mode == APPEND:
        spark_mode = "append"
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer_df.write.mode(spark_mode).jdbc(url, table, properties=opts)
