"""Insert-only dimensions: which natural keys a load adds, and their surrogate keys.

A dimension appends the distinct natural keys of each batch that match no member yet. Matching
is exact equality, so a key with a NULL part never matches and is appended again by every
batch holding it; with ``null_safe`` NULL equals NULL and every key is stored once.

For many batches at once the result is computed in one aggregation rather than a loop: a key
without NULLs is added by the first batch holding it, and a key with a NULL part by every batch
holding it. Grouping on the key plus "the batch, for NULL-part keys only" yields exactly those
members, and partial aggregation keeps hot keys (one company with a large share of all rows)
from piling up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.model import DimensionSpec
from starforge.operators.flatten import one_row_per_posting
from starforge.operators.keys import assign_surrogate_keys, materialize, max_key


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def key_match(left: DataFrame, right: DataFrame, left_cols, right_cols, null_safe: bool) -> Column:
    pairs = [
        left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc]
        for lc, rc in zip(left_cols, right_cols)
    ]
    return reduce(lambda a, b: a & b, pairs)


def dimension_source_rows(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staging rows that feed the dimension: those with an applicant element, or one per posting."""
    if "element_no" not in staging.columns:
        return staging
    return staging.where(F.col("element_no").isNotNull()) if spec.applicant_rows_only else one_row_per_posting(staging)


def dimension_members(
    staging: DataFrame,
    spec: DimensionSpec,
    existing: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The members the load adds: ``load_id``, ``load_ts`` and the natural key columns.

    ``staging`` carries ``load_id`` and ``load_ts`` and may hold any number of batches.
    ``existing`` is the dimension as it stands before the earliest of them.
    """
    src = list(spec.source_cols)
    rows = dimension_source_rows(staging, spec)
    repeat_group = F.lit(None).cast("long") if null_safe else F.when(any_null(src), F.col("load_id"))
    firsts = rows.groupBy(*src, repeat_group.alias("_repeat_batch")).agg(
        F.min(F.struct("load_id", "load_ts")).alias("_first")
    )
    members = firsts.select(F.col("_first.load_id").alias("load_id"), F.col("_first.load_ts").alias("load_ts"), *src)
    if existing is not None:
        known = existing.select(*[F.col(t).alias(f"_known{i}") for i, t in enumerate(spec.target_cols)])
        if not null_safe:
            known = known.where(all_present(known.columns))
        members = members.join(
            known, key_match(members, known, src, known.columns, null_safe), "left_anti"
        )
    return members


def load_dimension(
    staging: DataFrame,
    spec: DimensionSpec,
    existing: DataFrame | None = None,
    null_safe: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """The rows a load appends to the dimension, with keys continuing the current maximum.

    Members are numbered by load, then by their natural key columns in code-point order with
    NULLs last. Columns: the surrogate key, the target columns, ``insert_date`` and ``load_id``.
    """
    members = dimension_members(staging, spec, existing, null_safe)
    keyed = assign_surrogate_keys(
        members, ["load_id", *spec.source_cols], spec.id_col, max_key(existing, spec.id_col), num_partitions
    )
    return keyed.select(
        spec.id_col,
        *[F.col(s).alias(t) for s, t in zip(spec.source_cols, spec.target_cols)],
        F.col("load_ts").alias("insert_date"),
        "load_id",
    )


def new_natural_keys(staging: DataFrame, dimension: DataFrame, spec: DimensionSpec, null_safe: bool = False) -> DataFrame:
    """Distinct natural keys of one batch's staging that match no member of ``dimension``."""
    src = list(spec.source_cols)
    keys = dimension_source_rows(staging, spec).select(*src).distinct()
    known = dimension.select(*[F.col(t).alias(f"_known{i}") for i, t in enumerate(spec.target_cols)])
    return keys.join(known, key_match(keys, known, src, known.columns, null_safe), "left_anti")


def load_dimensions(
    staging: DataFrame,
    specs,
    existing: dict[str, DataFrame] | None = None,
    null_safe: bool = False,
    num_partitions: int | None = None,
) -> dict[str, DataFrame]:
    """All dimensions' appends in one pass: the same result as :func:`load_dimension` per spec.

    The natural keys of every dimension are stacked into one long table of
    (dimension, part1, part2); one aggregation finds the members, one anti join drops known
    keys, and one numbering in (dimension, load, key) order assigns all keys, each dimension
    continuing its own maximum. This runs a handful of jobs instead of several per dimension.
    """
    existing = existing or {}
    parts = []
    for spec in specs:
        src = list(spec.source_cols)
        rows = dimension_source_rows(staging, spec)
        parts.append(
            rows.select(
                F.lit(spec.table).alias("dimension"),
                F.col(src[0]).cast("string").alias("k1"),
                (F.col(src[1]) if len(src) > 1 else F.lit(None)).cast("string").alias("k2"),
                "load_id",
                "load_ts",
                any_null(src).alias("_has_null"),
            )
        )
    stacked = reduce(DataFrame.unionByName, parts)
    repeat_group = F.lit(None).cast("long") if null_safe else F.when(F.col("_has_null"), F.col("load_id"))
    firsts = stacked.groupBy("dimension", "k1", "k2", repeat_group.alias("_repeat_batch")).agg(
        F.min(F.struct("load_id", "load_ts")).alias("_first")
    )
    members = firsts.select(
        "dimension", "k1", "k2", F.col("_first.load_id").alias("load_id"), F.col("_first.load_ts").alias("load_ts")
    )
    starts = {spec.table: 0 for spec in specs}
    known_parts, max_parts = [], []
    for spec in specs:
        current = existing.get(spec.table)
        if current is None:
            continue
        cols = list(spec.target_cols)
        matchable = current if null_safe else current.where(all_present(cols))
        known_parts.append(
            matchable.select(
                F.lit(spec.table).alias("_kd"),
                F.col(cols[0]).cast("string").alias("_k1"),
                (F.col(cols[1]) if len(cols) > 1 else F.lit(None)).cast("string").alias("_k2"),
            )
        )
        max_parts.append(current.select(F.lit(spec.table).alias("dimension"), F.col(spec.id_col).alias("key")))
    if max_parts:
        for row in reduce(DataFrame.unionByName, max_parts).groupBy("dimension").agg(F.max("key").alias("m")).collect():
            starts[row["dimension"]] = int(row["m"] or 0)
    if known_parts:
        known = reduce(DataFrame.unionByName, known_parts)
        # Part 2 compares NULL-safe: it is NULL on both sides for one-part keys, and known keys
        # of two-part dimensions hold no NULL unless matching is NULL-safe anyway.
        k1 = members["k1"].eqNullSafe(known["_k1"]) if null_safe else members["k1"] == known["_k1"]
        cond = (members["dimension"] == known["_kd"]) & k1 & members["k2"].eqNullSafe(known["_k2"])
        members = members.join(known, cond, "left_anti")
    start_of = F.create_map(*[x for t, m in starts.items() for x in (F.lit(t), F.lit(m).cast("long"))])
    order = ["dimension", "load_id", "k1", "k2"]
    numbered = assign_surrogate_keys(members, order, "_pos", 0, num_partitions)
    # One row per dimension: where its members begin in the global numbering.
    first_pos = {r["dimension"]: int(r["p"]) for r in numbered.groupBy("dimension").agg(F.min("_pos").alias("p")).collect()}
    first_of = F.create_map(*[x for t in starts for x in (F.lit(t), F.lit(first_pos.get(t, 1)).cast("long"))])
    key = start_of[F.col("dimension")] + F.col("_pos") - first_of[F.col("dimension")] + F.lit(1)
    keyed = numbered.withColumn("_key", key.cast("long"))
    out = {}
    for spec in specs:
        cols = list(spec.target_cols)
        rows = keyed.where(F.col("dimension") == spec.table)
        out[spec.table] = rows.select(
            F.col("_key").alias(spec.id_col),
            F.col("k1").alias(cols[0]),
            *([F.col("k2").alias(cols[1])] if len(cols) > 1 else []),
            F.col("load_ts").alias("insert_date"),
            "load_id",
        )
    return out
