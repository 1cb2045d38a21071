"""Every field path and value type that raw landing bodies carry, declared or not.

Spark's JSON functions need a schema, and keep one value of a repeated field name. So each body is
walked in Python, inside the task that holds it, and sends only its distinct paths and types on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.model import RAW_POSTING_SCHEMA
from starforge.sources.landing import directly_in_landing, file_name


class Fields(list):
    """The (name, value) pairs of one JSON object, repeated names included."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers become 0: only their type counts, and they may be too long to convert.
_DECODER = json.JSONDecoder(object_pairs_hook=Fields, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_constant)


def json_type(value: object) -> str:
    if value is None:
        return "null"
    return {Fields: "object", list: "array", str: "string", bool: "boolean", int: "number"}[type(value)]


def value_types(body: str | None) -> set[tuple[str, str]]:
    """``(path, type)`` of all values inside the posting objects of a body.

    Names are joined by dots, and ``[]`` stands for the elements of an array. A body that is not one
    object or an array of objects has none, nor has one nested deeper than JSON parsers go.
    """
    try:
        value = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return set()
    postings = [value] if isinstance(value, Fields) else value
    if not isinstance(postings, list) or not all(isinstance(p, Fields) for p in postings):
        return set()
    found, left = set(), [("", posting) for posting in postings]
    while left:
        path, parent = left.pop()
        if isinstance(parent, Fields):
            inside = [(path + name, child) for name, child in parent]
        else:
            inside = [(path + "[]", child) for child in parent]
        for inner, child in inside:
            found.add((inner, json_type(child)))
            if isinstance(child, Fields):
                left.append((inner + ".", child))
            elif isinstance(child, list):
                left.append((inner, child))
    return found


def declared_paths(kind: T.DataType = RAW_POSTING_SCHEMA, path: str = "") -> list[str]:
    """The paths of all values that the posting schema declares."""
    if isinstance(kind, T.StructType):
        dot = "." if path else ""
        return [p for f in kind.fields for p in [path + dot + f.name, *declared_paths(f.dataType, path + dot + f.name)]]
    if isinstance(kind, T.ArrayType):
        return [path + "[]", *declared_paths(kind.elementType, path + "[]")]
    return []


def schema_drift(listing: DataFrame) -> DataFrame:
    """One row per path and type found in the landing folder's files: how many hold it, and since when."""

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                types = sorted(value_types(batch.column("body")[row].as_py()))
                # A lone half of a surrogate pair cannot be stored; it becomes a question mark.
                paths = pa.array([p.encode("utf-8", "replace").decode() for p, _ in types], pa.string())
                seen = batch.column("modified_at").take(pa.array([row] * len(types), pa.int64()))
                yield pa.RecordBatch.from_arrays([paths, pa.array([t for _, t in types], pa.string()), seen], ["path", "json_type", "modified_at"])

    path = F.col("file_path")
    files = listing.where(directly_in_landing(path) & ~file_name(path).rlike("^[_.]")).select("body", "modified_at")
    kind = files.schema["modified_at"].dataType.simpleString()
    found = files.mapInArrow(walked, f"path string, json_type string, modified_at {kind}")
    return found.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    ).withColumn("declared", F.col("path").isin(declared_paths()))
