"""Which fields the feed sends, by JSON type, whatever they are called and however deep they lie."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.config import materialize
from tallystar.operators.catalog import Measure
from tallystar.plans.ingest import TEXT_FIELDS, explode_records, used_payloads

JSON_TYPES = ("strings", "numbers", "booleans", "nulls", "others")


def count_fields(records: DataFrame) -> DataFrame:
    """``field`` and how many of its values have each of ``JSON_TYPES``, from objects in the column ``rec``.

    Walks down one level of objects at a time, without a schema. A field inside
    an object is named ``parent.child``; an object counts itself (as other) only
    when empty, as does an array, which is not entered. A repeated key counts
    once, with its last value. Every level combines its counts before it
    shuffles them, and only the objects inside it go on to the next.
    """
    level, counted = records.select(F.lit("").alias("field"), F.col("rec").alias("value")), []
    while not counted or not level.isEmpty():
        found = level.select(F.col("field").alias("parent"), F.explode(F.try_variant_get("value", "$", "map<string, variant>")).alias("key", "value"))
        fields = found.select(F.concat("parent", "key").alias("field"), "value", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")).alias("kind"))
        inner = F.col("kind").startswith("OBJECT<") & (F.col("kind") != "OBJECT<>")
        json_type = (
            F.when(F.col("kind") == "STRING", "strings")
            .when(F.col("kind") == "BOOLEAN", "booleans")
            .when(F.col("kind") == "VOID", "nulls")
            .when(F.col("kind").rlike("^(ARRAY|OBJECT)<"), "others")
            .otherwise("numbers")
        )
        counted.append(materialize(fields.where(~inner).groupBy("field", json_type.alias("json_type")).count(), "field_counts"))
        level = materialize(fields.where(inner).select(F.concat("field", F.lit(".")).alias("field"), "value"), "inner_objects")
    return reduce(DataFrame.union, counted).groupBy("field").pivot("json_type", JSON_TYPES).agg(F.sum("count"))


def feed_field_profile(payloads: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Every field in the records that staging uses, and those it knows that no record carries.

    ``known`` fields are the ones staging reads. ``absent`` counts the records
    without the field. A field that the source renames, drops or sends as
    another type shows here before its column in staging runs empty.
    """
    records = materialize(explode_records(used_payloads(payloads)).where(F.schema_of_variant("rec").startswith("OBJECT<")).select("rec"), "feed_records")
    names = [*dict.fromkeys([*TEXT_FIELDS, "updated_at", "meta.src", *(m.status_detail for m in measures)])]
    known = payloads.sparkSession.createDataFrame([(name, True) for name in names], "field string, known boolean")
    profile = count_fields(records).join(F.broadcast(known), "field", "full")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in JSON_TYPES]
    absent = F.lit(records.count()) - sum(counts[1:], counts[0])
    return profile.select("field", F.coalesce("known", F.lit(False)).alias("known"), *counts, absent.alias("absent"))
