"""Dense surrogate keys assigned in parallel.

A global ``row_number()`` without ``PARTITION BY`` moves every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on partitioning. Instead the rows
are range-partitioned on the ordering, sorted inside each partition and written once to the
checkpoint folder (range bounds are sampled, so the partitioning must not be recomputed).
Counting each partition then gives every partition its starting offset; only those per-partition
counts, one number per partition, reach the driver.

For distinct rows the ordering is total, so the keys equal a global ``row_number()`` over the
same ordering whatever the partition count, worker count or input layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import scratch_dir

_PART = "__sk_part"
_SEQ = "__sk_seq"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and continue from the copy.

    This cuts the lineage like ``checkpoint()``, but the copy is columnar and compressed, and
    later reads prune columns.
    """
    path = f"{scratch_dir(df.sparkSession, 'stage')}/data"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    With ``distinct``, equal rows count once. They lie in the same range, so this needs no shuffle of its own.

    String columns sort by code point and NULLs sort last. ``start`` is the current maximum key
    of the table being appended to. The result is materialized.
    """
    order = _order(order_by)
    # Without an explicit count, adaptive execution sizes the range partitions from the data
    # (merging neighbours, which keeps the ranges in order); numbering uses whatever partitions
    # actually run, so either way the keys are the same.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    if distinct:
        ranged = ranged.distinct()
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    counts = {r[_PART]: r["n"] for r in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast("array<bigint>"), F.col(_PART) + 1)
    # monotonically_increasing_id() is (partition index << 33) + position inside the partition.
    position = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    base = start if isinstance(start, Column) else F.lit(start)
    return tagged.withColumn(id_col, (base.cast("long") + offset + position + F.lit(1)).cast("long")).drop(_PART, _SEQ)


def max_key(df: DataFrame | None, id_col: str) -> int:
    """The greatest key of a table, 0 when the table is empty or absent."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)
