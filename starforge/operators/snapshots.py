"""Latest-version snapshots merged by key.

A snapshot keeps, per key, the latest version in record order (file modification time, then
file path, then record number). Picking the latest is ``max`` over a struct that starts with the
order columns, which is associative and commutative: merging files one by one, or all at once,
or in partial aggregates per partition, gives the same table. That is what lets the one-pass
aggregation stand in for a file-by-file upsert, and it keeps hot keys cheap (partial aggregation
collapses them before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ORDER = ("file_modified", "source_file", "record_no")
VERSION = "_version"


def version(value_cols: Sequence[str | Column], order_cols: Sequence[str] = RECORD_ORDER) -> Column:
    """A struct of the order columns followed by the values; its ``max`` is the latest version."""
    values = [F.col(c) if isinstance(c, str) else c for c in value_cols]
    return F.struct(*[F.col(c) for c in order_cols], *values)


def latest_state(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str | Column], *extra: Column) -> DataFrame:
    """Snapshot state: per key, the latest version plus any extra mergeable aggregates."""
    return df.groupBy(*key_cols).agg(F.max(version(value_cols)).alias(VERSION), *extra)


def merge_latest(current: DataFrame, update: DataFrame, key_cols: Sequence[str], **mergers: str) -> DataFrame:
    """Upsert ``update`` into ``current``: matching keys take the later version, others are inserted.

    ``mergers`` names how each extra aggregate column combines (``min``, ``max`` or ``sum``).
    """
    fns = {"min": F.min, "max": F.max, "sum": F.sum}
    both = current.unionByName(update)
    return both.groupBy(*key_cols).agg(
        F.max(VERSION).alias(VERSION), *[fns[how](c).alias(c) for c, how in mergers.items()]
    )


def unpack(state: DataFrame, key_cols: Sequence[str], value_names: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Flatten a snapshot state into plain columns."""
    return state.select(*key_cols, *[F.col(f"{VERSION}.{n}").alias(n) for n in value_names], *extra)
