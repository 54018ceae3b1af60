"""Feed ingest: landed HTTP payloads -> accepted JSON envelopes -> wide staging.

A payload is *accepted* when its status is 200 and its body is one JSON
object whose ``data.content`` is an array; otherwise it is a reject with the
first failing reason: ``http_status``, ``not_json`` or ``no_content``. Retries
land the same URL several times; staging uses, per URL, only the accepted
payload with the latest ``fetched_at`` (tie: highest ``payload_id``).

Bodies are parsed in the JVM (VARIANT). Choosing the used payloads needs only
``(payload_id, url, fetched_at)``: a map-side ``max_by`` aggregate per URL
over those small rows. The bodies of the chosen payloads are then selected
with a semi-join on the unique ``payload_id``, which adaptive execution
broadcasts when the chosen set is small and hash-partitions evenly otherwise.
A URL with many retries never concentrates bodies in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.config import materialize
from tallystar.functions.json import (
    content_array,
    document,
    field_text,
    fields,
    integer_value,
    is_complete_json,
    is_fractional_number,
    is_integer_text,
    value_text,
    wrapped_document,
)
from tallystar.operators.catalog import Measure

ACCEPTED = "accepted"
HTTP_STATUS = "http_status"
NOT_JSON = "not_json"
NO_CONTENT = "no_content"

# Text keys of a feed record, in staging order.
TEXT_FIELDS = ("tanggal", "kode_prov", "nama_prov", "kode_kab", "nama_kab", "kode_kec", "nama_kec")
PAYLOAD_COLUMNS = ("payload_id", "url", "status_code", "fetched_at")
UPDATED_AT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


class NoAcceptedRecordsError(ValueError):
    """No payload was accepted, or accepted payloads carried no record."""


class RejectedPayloadsError(ValueError):
    """Some payloads cannot be staged and the run was asked to fail on rejects."""


def _once(*cols: Column) -> Column:
    """Evaluate ``cols`` once per row as generator output (an optimizer boundary)."""
    return F.inline(F.array(F.struct(*cols)))


def classify(payloads: DataFrame) -> DataFrame:
    """Payload columns plus ``outcome``, ``content`` (array of variant records) and ``records``.

    Sets ``spark.sql.variant.allowDuplicateKeys`` for the session: a record that
    repeats a key is still JSON, and its last value counts.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Each parsing step is produced by a one-row generator: the optimizer cannot
    # push a filter or projection below a generator's output, so each body is
    # parsed once per row instead of once per expression that uses it.
    wrapped = payloads.select(*PAYLOAD_COLUMNS, _once(wrapped_document(F.col("body")).alias("__w")))
    parsed = wrapped.select(
        *PAYLOAD_COLUMNS,
        _once(
            is_complete_json(F.col("__w")).alias("__json"),
            content_array(document(F.col("__w"))).alias("content"),
        ),
    )
    outcome = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit(HTTP_STATUS))
        .when(~F.col("__json"), F.lit(NOT_JSON))
        .when(F.col("content").isNull(), F.lit(NO_CONTENT))
        .otherwise(F.lit(ACCEPTED))
    )
    return parsed.select(
        *PAYLOAD_COLUMNS,
        outcome.alias("outcome"),
        F.when(outcome == ACCEPTED, F.col("content")).alias("content"),
    ).withColumn("records", F.when(F.col("outcome") == ACCEPTED, F.size("content").cast("long")))


def payload_index(payloads: DataFrame) -> DataFrame:
    """One small row per payload: its columns, ``outcome`` and ``records``, bodies dropped.

    This is the only pass that parses every body; rejects, the audit and the
    choice of used payloads all derive from it. Materialise it (it is tiny
    next to the bodies) when more than one of them is needed.
    """
    return classify(payloads).drop("content")


def payload_rejects(payloads: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Payloads that cannot be staged, with the first failing reason."""
    c = payload_index(payloads) if index is None else index
    return c.where(F.col("outcome") != ACCEPTED).select(*PAYLOAD_COLUMNS, F.col("outcome").alias("reason"))


def assert_no_rejects(rejects: DataFrame) -> None:
    """Fail before any write when a reject exists (the default policy of a refresh)."""
    first = rejects.select("payload_id", "reason").limit(5).collect()
    if first:
        raise RejectedPayloadsError(f"payloads cannot be staged, e.g. {[tuple(r) for r in first]}")


def latest_fetch_ids(index: DataFrame) -> DataFrame:
    """``payload_id`` of the latest fetch per URL (tie: highest payload_id).

    An aggregate rather than a window: ``max_by`` combines map-side, so a URL
    fetched very many times never gathers its rows into one task.
    """
    order = F.struct("fetched_at", "payload_id")
    return index.groupBy("url").agg(F.max_by("payload_id", order).alias("payload_id")).select("payload_id")


def _used_ids(classified: DataFrame) -> DataFrame:
    """``payload_id`` of the latest accepted fetch of every URL."""
    accepted = classified.where(F.col("outcome") == ACCEPTED).select("payload_id", "url", "fetched_at")
    return latest_fetch_ids(accepted)


def payload_audit(payloads: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One row per payload: outcome, record count and whether staging uses it.

    Without a given ``index`` the classification is written once to the
    scratch folder, so bodies are parsed once for both uses of it.
    """
    c = materialize(payload_index(payloads), "payload_index") if index is None else index
    used = _used_ids(c)
    flagged = c.join(used.select("payload_id", F.lit(True).alias("__used")), "payload_id", "left")
    return flagged.select(
        *PAYLOAD_COLUMNS, "outcome", "records", F.coalesce(F.col("__used"), F.lit(False)).alias("used")
    )


def used_payloads(payloads: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The raw payload rows staging is built from: latest accepted fetch per URL."""
    c = payload_index(payloads) if index is None else index
    return payloads.join(_used_ids(c), "payload_id", "left_semi")


def land_records(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Every payload's outcome and records as raw text, from the one pass that parses the bodies.

    Written once to shared storage; rejects, quarantine and staging read it. A
    payload without records has one row, whose ``position`` is null.
    """
    found = classify(payloads).select(*PAYLOAD_COLUMNS, "outcome", "records", F.posexplode_outer("content").alias("position", "rec"))
    own = [F.col(name).alias(f"__{name}") for name in (*PAYLOAD_COLUMNS, "outcome", "records")]
    return materialize(found.select(*own, "position", *record_text_columns(F.col("rec"), measures, flags=True)), "landed_records")


def landed_payloads(landed: DataFrame) -> DataFrame:
    """The index of payloads (see :func:`payload_index`) that landed records hold."""
    firsts = landed.where(F.coalesce("position", F.lit(0)) == 0)
    return firsts.select(*(F.col(f"__{name}").alias(name) for name in (*PAYLOAD_COLUMNS, "outcome", "records")))


def used_texts(landed: DataFrame) -> DataFrame:
    """The landed records of the latest accepted fetch of every URL."""
    used = _used_ids(landed_payloads(landed))
    records = landed.where("position IS NOT NULL").withColumn("payload_id", F.col("__payload_id").cast("long"))
    return records.join(used, "payload_id", "left_semi").drop(*(f"__{name}" for name in (*PAYLOAD_COLUMNS, "outcome", "records")))


def explode_records(payloads: DataFrame) -> DataFrame:
    """``payload_id, position, rec`` for every element of accepted payloads' content."""
    c = classify(payloads).where(F.col("outcome") == ACCEPTED)
    return c.select("payload_id", F.posexplode("content").alias("position", "rec"))


def _measure_names(measures: Sequence[Measure]) -> list[str]:
    seen: dict[str, None] = {}
    for m in sorted(measures):
        seen.setdefault(m.status_detail, None)
    return list(seen)


def record_text_columns(rec: Column, measures: Sequence[Measure], flags: bool = False) -> list[Column]:
    """The known keys of a variant record as raw-text columns, in staging order.

    With ``flags``, a boolean ``__fraction_<measure>`` per measure marks JSON
    numbers that are not integer tokens (``3.0``, ``1e3``), whose text alone
    looks integral; typing and quarantine need it, raw-text output does not.
    """
    names = _measure_names(measures)
    found = fields(rec, [*dict.fromkeys([*TEXT_FIELDS, *names, "meta", "updated_at"])])
    cols = [value_text(found[name]).alias(name) for name in (*TEXT_FIELDS, *names)]
    cols += [field_text(found["meta"], "$.src").alias("meta_src"), value_text(found["updated_at"]).alias("updated_at")]
    if flags:
        cols += [is_fractional_number(found[name]).alias(_fraction(name)) for name in names]
    return cols


def _fraction(measure: str) -> str:
    return f"__fraction_{measure}"


def record_texts(records: DataFrame, measures: Sequence[Measure], flags: bool = False) -> DataFrame:
    """Every known record key as raw text: ``payload_id, position, <fields>, meta_src, updated_at``."""
    cols = record_text_columns(F.col("rec"), measures, flags)
    return records.select(F.col("payload_id").cast("long"), F.col("position").cast("int"), *cols)


def json_records(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """All accepted payloads' records (retries included), every field as raw text."""
    return record_texts(explode_records(payloads), measures)


def updated_at_value(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` read as a UTC wall-clock timestamp, else NULL."""
    return F.when(text.rlike(UPDATED_AT_TEXT), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def staging_schema(measures: Sequence[Measure]) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in TEXT_FIELDS]
    fields += [T.StructField(m, T.LongType()) for m in _measure_names(measures)]
    fields += [
        T.StructField("meta_src", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("payload_id", T.LongType()),
    ]
    return T.StructType(fields)


def _measure_value(texts: DataFrame, m: str) -> Column:
    value = integer_value(F.col(m))
    if _fraction(m) in texts.columns:
        value = F.when(~F.col(_fraction(m)), value)
    return value.alias(m)


def type_records(texts: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Raw-text records to typed staging rows; bad measure values become NULL."""
    cols = [F.col(k) for k in TEXT_FIELDS]
    cols += [_measure_value(texts, m) for m in _measure_names(measures)]
    cols += [F.col("meta_src"), updated_at_value(F.col("updated_at")).alias("updated_at"), F.col("payload_id")]
    return texts.select(*cols)


def used_record_texts(payloads: DataFrame, measures: Sequence[Measure], index: DataFrame | None = None) -> DataFrame:
    """Raw-text records of the payloads staging uses, with the fraction flags."""
    return record_texts(explode_records(used_payloads(payloads, index)), measures, flags=True)


def stage_records(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """The wide staging rows: records of the latest accepted fetch of each URL, typed."""
    return type_records(used_record_texts(payloads, measures), measures)


def quarantine_from_texts(texts: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Measure values present but not integers, one row per record and measure."""
    def entry(m: str) -> Column:
        fraction = F.col(_fraction(m)) if _fraction(m) in texts.columns else F.lit(False)
        return F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw_value"), fraction.alias("fraction"))

    entries = F.array(*[entry(m) for m in _measure_names(measures)])
    bad = F.filter(entries, lambda e: e["raw_value"].isNotNull() & (e["fraction"] | ~is_integer_text(e["raw_value"])))
    return texts.select("payload_id", "position", F.inline(bad)).drop("fraction")


def measure_quarantine(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Bad measure values in the records staging uses."""
    return quarantine_from_texts(used_record_texts(payloads, measures), measures)


def variant_schema_ddl(schema: str) -> str:
    """A ``schema_of_variant`` string as Spark DDL: objects become structs, keys are quoted, always-null fields are text."""
    types = {"OBJECT<": "STRUCT<", "VOID": "STRING"}
    token = r"(`(?:[^`]|``)*`)|([^\s<>,:`]+)(?=: )|(OBJECT<|\bVOID\b)"
    return re.sub(token, lambda m: m[1] or (f"`{m[2]}`" if m[2] else types[m[3]]), schema)


def _numbered(dtype: T.DataType) -> T.DataType:
    """The same structure with fields named by their place, which any field can be reached by."""
    if not isinstance(dtype, T.StructType):
        return dtype
    return T.StructType([T.StructField(f"f{n}", _numbered(f.dataType)) for n, f in enumerate(dtype.fields)])


def _leaves(dtype: T.DataType, value: Column, path: tuple[str, ...] = ()) -> Iterator[tuple[str, T.DataType, Column]]:
    """Name (``parent.child``), type and value of every field that is not itself a struct."""
    if isinstance(dtype, T.StructType):
        for n, field in enumerate(dtype.fields):
            yield from _leaves(field.dataType, value[f"f{n}"], (*path, field.name))
    else:
        yield ".".join(path), dtype, value


def json_flatten(payloads: DataFrame) -> DataFrame:
    """Accepted records flattened under a schema inferred from all of them, one column per leaf.

    The schema is merged with ``schema_of_variant_agg`` (partial per task,
    then merged: one small string reaches the driver). A key whose type
    varies between records infers as VARIANT and is kept as JSON text, one
    that is always null as text. A name that is taken, upper and lower case
    being equal, gets the next free number: ``position_2``.
    """
    records = explode_records(payloads)
    objects = records.where(F.schema_of_variant("rec").startswith("OBJECT"))
    schema = objects.agg(F.schema_of_variant_agg("rec")).first()[0]
    if schema is None or not schema.startswith("OBJECT"):
        return records.select("payload_id", "position")
    ddl = variant_schema_ddl(schema)
    dtype = T.DataType.fromDDL(ddl)
    typed = records.select("payload_id", "position", F.try_variant_get("rec", "$", ddl).cast(_numbered(dtype)).alias("r"))
    columns, taken = [], {"payload_id", "position"}
    for name, leaf, value in _leaves(dtype, F.col("r")):
        free = next(n for n in chain([name], (f"{name}_{k}" for k in count(2))) if n.lower() not in taken)
        taken.add(free.lower())
        if isinstance(leaf, T.VariantType):
            value = F.when(~F.is_variant_null(value), F.coalesce(F.try_variant_get(value, "$", "string"), F.to_json(value)))
        columns.append(value.alias(free))
    return typed.select("payload_id", "position", *columns)


def upsert_staging(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Replace every (district, raw date) pair the new rows carry; keep all others.

    Pairs match exactly with NULL equal to NULL. Repeated rows on either side
    are kept. The result has the columns and types of ``existing``.
    """
    pairs = new.select(
        F.col("kode_kab").alias("__k"), F.col("tanggal").alias("__t")
    ).distinct()
    kept = existing.join(
        pairs,
        existing["kode_kab"].eqNullSafe(pairs["__k"]) & existing["tanggal"].eqNullSafe(pairs["__t"]),
        "left_anti",
    )
    incoming = new.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in existing.schema.fields])
    return kept.unionByName(incoming)


# DuckDB statements of the ingest queries over view ``feed_payloads``, used
# as independent checks of the JVM-side parsing.
CLASSIFIED_PAYLOADS_SQL = """
SELECT payload_id, url, status_code, fetched_at, body,
  CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.data') IS DISTINCT FROM 'OBJECT'
            OR json_type(body, '$.data.content') IS DISTINCT FROM 'ARRAY' THEN 'no_content'
       ELSE 'accepted' END AS outcome
FROM feed_payloads
"""

PAYLOAD_REJECTS_SQL = f"""
SELECT payload_id, url, status_code, fetched_at, outcome AS reason
FROM ({CLASSIFIED_PAYLOADS_SQL}) WHERE outcome <> 'accepted'
"""

USED_PAYLOADS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM ({CLASSIFIED_PAYLOADS_SQL}) WHERE outcome = 'accepted') WHERE rn = 1
"""

PAYLOAD_AUDIT_SQL = f"""
SELECT c.payload_id, c.url, c.status_code, c.fetched_at, c.outcome,
       CASE WHEN c.outcome = 'accepted' THEN CAST(json_array_length(c.body, '$.data.content') AS BIGINT) END AS records,
       u.payload_id IS NOT NULL AS used
FROM ({CLASSIFIED_PAYLOADS_SQL}) c LEFT JOIN ({USED_PAYLOADS_SQL}) u ON c.payload_id = u.payload_id
"""


def _record_texts_sql(source: str) -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    keys = [*TEXT_FIELDS, *[d for _, _, d in STANDARD_CATALOG]]
    fields = ", ".join(f"json_extract_string(rec, '$.\"{k}\"') AS {k}" for k in keys)
    return f"""
SELECT payload_id, position, {fields},
       json_extract_string(rec, '$.meta.src') AS meta_src, json_extract_string(rec, '$.updated_at') AS updated_at
FROM (SELECT payload_id, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position, unnest(recs) AS rec
      FROM (SELECT payload_id, json_extract(body, '$.data.content[*]') AS recs FROM ({source})))
"""


JSON_RECORDS_SQL = _record_texts_sql(f"SELECT * FROM ({CLASSIFIED_PAYLOADS_SQL}) WHERE outcome = 'accepted'")
USED_RECORD_TEXTS_SQL = _record_texts_sql(USED_PAYLOADS_SQL)


def _stage_feed_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    int_re = r"^\s*([+-]?\d+)\s*$"
    measures = ", ".join(
        f"CASE WHEN regexp_matches({d}, '{int_re}') THEN TRY_CAST(regexp_extract({d}, '{int_re}', 1) AS BIGINT) END AS {d}"
        for _, _, d in STANDARD_CATALOG
    )
    ts = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
    return f"""
SELECT {', '.join(TEXT_FIELDS)}, {measures}, meta_src,
       CASE WHEN regexp_matches(updated_at, '{ts}') THEN TRY_CAST(replace(updated_at, 'Z', '') AS TIMESTAMP) END AS updated_at,
       payload_id
FROM ({USED_RECORD_TEXTS_SQL})
"""


STAGE_FEED_SQL = _stage_feed_sql()


def _quarantine_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    int_re = r"^\s*([+-]?\d+)\s*$"
    arms = " UNION ALL ".join(
        f"SELECT payload_id, position, '{d}' AS measure, {d} AS raw_value FROM t "
        f"WHERE {d} IS NOT NULL AND NOT regexp_matches({d}, '{int_re}')"
        for _, _, d in STANDARD_CATALOG
    )
    return f"WITH t AS ({USED_RECORD_TEXTS_SQL}) {arms}"


MEASURE_QUARANTINE_SQL = _quarantine_sql()


def _upsert_sql() -> str:
    from tallystar.operators.catalog import STANDARD_CATALOG

    cols = ", ".join([*TEXT_FIELDS, *[d for _, _, d in STANDARD_CATALOG], "meta_src", "updated_at"])
    return f"""
WITH new AS ({STAGE_FEED_SQL})
SELECT {cols} FROM case_staging s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.kode_kab IS NOT DISTINCT FROM s.kode_kab
                                        AND n.tanggal IS NOT DISTINCT FROM s.tanggal)
UNION ALL SELECT {cols} FROM new
"""


STAGING_UPSERT_SQL = _upsert_sql()


def spread(payloads: DataFrame) -> DataFrame:
    """Spread payload rows over every core when the scan yields fewer tasks.

    Bodies are large and parsing them is the heavy step; a landing table
    written as one or two row groups would otherwise be parsed by one or two
    tasks. A table already split into enough scan tasks is left as it is.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() >= cores:
        return payloads
    return payloads.repartition(cores)
