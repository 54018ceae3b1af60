"""tallystar: a Spark-native star-schema warehouse for daily district case feeds.

The library turns JSON feed payloads into a wide staging table, rolls any
catalog of measures up by geography and period into long fact tables with
dense deterministic ids, extracts dimensions, and publishes everything to
catalog tables or JDBC databases in a refresh that is safe to rerun.

Sub-packages:

* ``functions`` – column expressions (date parsing, JSON field access).
* ``sources``   – readers: Parquet/catalog tables, JDBC, HTTP fetch.
* ``operators`` – DataFrame -> DataFrame building blocks (rollup, ids, ...).
* ``sinks``     – write modes (replace, reload, recreate, append).
* ``plans``     – the warehouse, ingest and reporting jobs built from them.
* ``streaming`` – Structured Streaming versions of staging and rollups.
"""

__version__ = "0.1.0"
