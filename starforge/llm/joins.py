"""Joins and schemas that several corpus operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

HOT_KEYS = 1000


def with_id(kind: DataType, fields: str) -> StructType:
    """A schema of ``id``, of any type, and further fields in DDL."""
    return StructType([StructField("id", kind), *StructType.fromDDL(fields).fields])


def packed(bucket: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """Arrays cut by bucket: a row per bucket that has any, with each column's values as bytes.

    A shuffle of such rows moves 8 bytes a value instead of a row for each.
    """
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    arrays = {name: pa.array([x[order[cuts[b] : cuts[b + 1]]].tobytes() for b in full], pa.binary()) for name, x in columns.items()}
    return pa.table({"bucket": pa.array(full, pa.int32()), **arrays})


def unpacked(group: pa.Table, name: str, kind: type) -> np.ndarray:
    """A column's values of all rows of one bucket."""
    return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)


def spread_join(rows: DataFrame, entries: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join ``rows`` with the one entry of their key, though a few keys hold most rows.

    ``size`` is the entries' column with the number of rows they meet. The entries with the largest
    sizes are joined by broadcast. There are at most ``HOT_KEYS`` of them, and any other key then
    holds under one in ``HOT_KEYS`` of the rows, so no key of the shuffled join is hot. Rows
    already joined go into that join under a key of their own, which no entry has.
    """
    fields = [c for c in entries.columns if c != key]
    packed = entries.select(key, F.struct(*fields).alias("entry"))
    hot = packed.orderBy(F.desc(f"entry.{size}"), key).limit(HOT_KEYS).withColumnRenamed("entry", "hot")
    met = rows.join(F.broadcast(hot), key, "left")
    met = met.withColumn("salt", F.when(F.col("hot").isNotNull(), F.xxhash64(*rows.columns)).otherwise(0))
    # Keyed by a struct of both: partitioned by the key alone, as entries may be, hot rows would meet again.
    rest = packed.where(F.col(key).isNotNull()).select(F.struct(F.col(key).alias("key"), F.lit(0).cast("long").alias("salt")).alias("probe"), F.col("entry").alias("cold"))
    met = met.withColumn("probe", F.struct(F.col(key).alias("key"), F.col("salt").cast("long").alias("salt")))
    found = met.join(rest, "probe", "left").withColumn("entry", F.coalesce("hot", "cold"))
    return found.select(*rows.columns, *[F.col(f"entry.{c}").alias(c) for c in fields])
