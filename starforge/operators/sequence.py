"""The nearest earlier row per key in one shuffle, without per-key windows.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one task, so one hot key
(an applicant name or an advert delivered very often) can stall the stage. Here the rows are
range-partitioned on (key, order), which spreads a frequent key over several tasks. Each task
walks its sorted rows once and notes the nearest earlier row of each. What a task cannot see, the
last row of the tasks before it, is one row per task and is joined in afterwards.

With a condition on the earlier rows this is also an as-of join: put both sides into one table
and look for the nearest earlier row of the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.keys import materialize

_AMONG, _FOUND, _TAIL, _TASK, _CARRIED = "_among", "_found", "_tail", "_task", "_carried"


def _walk(columns: list[str], noted: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each sorted row the nearest earlier row that counts; a last row of its own holds the task's last one."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, kinds = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.StructArray.from_arrays([batch.column(c) for c in noted], names=noted)
            if latest is None:
                latest, kinds = pa.nulls(1, rows.type), [batch.column(c).type for c in columns]
            counts = batch.column(_AMONG).to_numpy(zero_copy_only=False)
            # Position 0 stands for the row carried over from earlier batches.
            last = np.maximum.accumulate(np.where(counts, np.arange(1, len(counts) + 1), 0))
            pool = pa.concat_arrays([latest, rows])
            found = pool.take(pa.array(np.concatenate([[0], last[:-1]])))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], found, pa.array(np.zeros(len(counts), dtype=bool))], names=[*columns, _FOUND, _TAIL]
            )
            latest = pool.take(pa.array([last[-1]]))
        if latest is not None:
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, k) for k in kinds], latest, pa.array([True])], names=[*columns, _FOUND, _TAIL])

    return walk


def with_earlier(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
    among: Column | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add ``value_cols`` of the nearest earlier row with the same key, and ``<prefix>exists``.

    Only rows that meet ``among`` count as earlier rows; by default all do. ``backwards`` turns the
    order round, which gives the nearest later row. NULL keys equal each other. Rows that tie in the
    order follow one another in any order. The result is materialized.
    """
    noted = list(dict.fromkeys([*key_cols, *value_cols]))
    order = [F.col(c).asc() for c in key_cols] + [F.col(c).desc() if backwards else F.col(c).asc() for c in order_cols]
    counted = df.withColumn(_AMONG, F.lit(True) if among is None else F.coalesce(among, F.lit(False)))
    fields = [T.StructField(f.name, f.dataType) for f in df.schema]
    found = T.StructType([T.StructField(c, df.schema[c].dataType) for c in noted])
    schema = T.StructType([*fields, T.StructField(_FOUND, found), T.StructField(_TAIL, T.BooleanType())])
    walked = counted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_walk(df.columns, noted), schema)
    stored = materialize(walked.withColumn(_TASK, F.spark_partition_id()))

    # One row per task, so neither the window nor the broadcast grows with the rows.
    before = Window.orderBy(_TASK).rowsBetween(Window.unboundedPreceding, -1)
    tails = stored.where(_TAIL).select(_TASK, F.last(_FOUND, ignorenulls=True).over(before).alias(_CARRIED))
    joined = stored.where(~F.col(_TAIL)).join(F.broadcast(tails), _TASK, "left")
    joined = joined.withColumn(_FOUND, F.coalesce(_FOUND, _CARRIED))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{_FOUND}.{c}")) for c in key_cols], F.col(_FOUND).isNotNull())
    return joined.select(
        *df.columns, *[F.when(same, F.col(f"{_FOUND}.{c}")).alias(f"{prefix}{c}") for c in value_cols], same.alias(f"{prefix}exists")
    )


def differs(a: str, b: str) -> Column:
    """True when two columns differ, NULL counting as equal to NULL."""
    return ~F.col(a).eqNullSafe(F.col(b))
