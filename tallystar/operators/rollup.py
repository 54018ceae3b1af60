"""Catalog-driven rollup: group a wide table and emit one long row per measure.

For each group of ``keys`` the rollup sums every catalog measure column and
unpivots the sums into ``(keys..., case_id, total)``. It plans as one scan, one
partial-then-final hash aggregate (so a hot geography is combined map-side
before the shuffle) and an ``Expand`` for the unpivot. Writing it as one query
per measure joined by ``UNION`` would plan one scan and shuffle per measure.

Semantics: SUM skips NULLs and a group of only NULLs gives NULL (never 0);
repeated rows count each time; negative corrections are added; NULL keys form
their own group. Sums run in the measure's integer type, which is exact and
raises on overflow under ANSI mode, and are cast to double once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.config import materialize as materialize_table
from tallystar.operators.catalog import Measure
from tallystar.operators.keys import with_dense_rank


def measure_columns(measures: Sequence[Measure]) -> tuple[list[tuple[int, str]], dict[str, str]]:
    """Distinct (id, column) pairs sorted by id, and one sum alias per column."""
    pairs = sorted({(m.id, m.status_detail) for m in measures})
    aliases: dict[str, str] = {}
    for _, detail in pairs:
        aliases.setdefault(detail, f"__sum{len(aliases)}")
    return pairs, aliases


def aggregate_measures(df: DataFrame, measures: Sequence[Measure], keys: Mapping[str, Column]) -> DataFrame:
    """Wide aggregate: one row per distinct ``keys`` tuple, one sum column per measure column.

    Returns the key columns plus ``__sum<i>`` columns; :func:`unpivot_measures`
    turns it into the long form.
    """
    _, aliases = measure_columns(measures)
    projected = df.select(*[expr.alias(name) for name, expr in keys.items()], *[F.col(f"`{d}`") for d in aliases])
    sums = [F.sum(F.col(f"`{d}`")).alias(alias) for d, alias in aliases.items()]
    return projected.groupBy(*keys.keys()).agg(*sums)


def unpivot_measures(wide: DataFrame, measures: Sequence[Measure], key_names: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Wide sums to long ``(key_names..., extra..., case_id, total)`` rows."""
    pairs, aliases = measure_columns(measures)
    values = [F.col(aliases[d]).cast("double").alias(str(i)) for i, d in pairs]
    ids = [*key_names, *extra]
    long = wide.unpivot(ids, values, "case_id", "total")
    return long.withColumn("case_id", F.col("case_id").cast("int"))


def rollup_measures(df: DataFrame, measures: Sequence[Measure], keys: Mapping[str, Column]) -> DataFrame:
    """Long rollup ``(keys..., case_id int, total double)``, no ids."""
    wide = aggregate_measures(df, measures, keys)
    return unpivot_measures(wide, measures, list(keys))


def rollup_with_ids(
    df: DataFrame, measures: Sequence[Measure], keys: Mapping[str, Column], id_name: str = "id", materialize: bool = True
) -> DataFrame:
    """Long rollup with dense ids 1..N ordered by ``keys`` then case_id, NULLs first.

    Every group yields exactly one row per distinct measure, so a row's id is
    ``group_rank * measures + measure_rank + 1``. Groups are ranked on the wide
    aggregate (one row per group) rather than on the K-times-larger long table.

    Ranking reads the aggregate twice (group positions and per-geography
    counts). With ``materialize`` the aggregate is first written once to the
    shared scratch folder (far smaller than the input), so the input is
    scanned once; this runs a job when called. Pass False when ``df`` is
    itself a small materialised table.
    """
    wide = aggregate_measures(df, measures, keys)
    if materialize:
        wide = materialize_table(wide, "rollup")
    return number_groups(wide, measures, list(keys), id_name)


def number_groups(wide: DataFrame, measures: Sequence[Measure], keys: Sequence[str], id_name: str = "id") -> DataFrame:
    """The long rows of a wide aggregate, with the ids that :func:`rollup_with_ids` describes."""
    pairs, _ = measure_columns(measures)
    k = len(pairs)
    position = {i: p for p, (i, _) in enumerate(pairs)}
    ranked = with_dense_rank(wide, keys, "__group")
    long = unpivot_measures(ranked, measures, keys, ["__group"])
    measure_rank = F.element_at(
        F.create_map(*[x for i, p in position.items() for x in (F.lit(i), F.lit(p))]),
        F.col("case_id"),
    )
    with_id = long.withColumn(id_name, F.col("__group") * F.lit(k) + measure_rank + F.lit(1))
    return with_id.drop("__group")


def aggregate_groupings(
    df: DataFrame, measures: Sequence[Measure], keys: Mapping[str, Column], groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Several wide aggregates from one scan and one shuffle.

    ``groupings`` names each aggregate and lists its keys. Every row carries
    that name in ``grouping``, NULL in the keys that are not its own, and the
    ``__sum<i>`` columns. Rows combine map-side within each grouping.
    """
    _, aliases = measure_columns(measures)
    projected = df.select(*[expr.alias(name) for name, expr in keys.items()], *[F.col(f"`{d}`").alias(a) for d, a in aliases.items()])
    sets = [[F.col(k) for k in grouped] for grouped in groupings.values()]
    sums = [F.sum(a).alias(a) for a in aliases.values()]
    wide = projected.groupingSets(sets, *[F.col(k) for k in keys]).agg(F.grouping_id().alias("__set"), *sums)
    # The grouping id has a bit for each key, the last key's lowest, set where the key is left out.
    name = F.lit(None).cast("string")
    for grouping, grouped in groupings.items():
        left_out = sum(1 << place for place, k in enumerate(reversed(list(keys))) if k not in grouped)
        name = F.when(F.col("__set") == left_out, grouping).otherwise(name)
    return wide.select(name.alias("grouping"), *keys, *aliases.values())
