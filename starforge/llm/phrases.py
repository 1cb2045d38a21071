"""Removal of byte strings that repeat anywhere in a corpus, by prefix-free parsing.

Rolling hashes cut texts into phrases: the smallest hash of a window is the trigger, so equal text is
cut alike wherever it stands, and each phrase reaches far enough to hold every window that begins
in it. Texts thus become a parse over a dictionary of distinct phrases. A phrase that the parse has
twice settles all its windows at once, which in repetitive text leaves little to do. Dictionary
phrases that agree only in part are brought together by their trigger, and a suffix array of them
puts their windows in order: those with equal prefixes of full length are neighbours. See
``repeats`` for the exchange.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.joins import unpacked
from starforge.llm.repeats import Shards, Windows, by_level, covered
from starforge.llm.texts import BYTE_VALUES, utf8
from starforge.operators.keys import materialize
from starforge.sources.tables import read_table

LENGTH = 400


def prefix_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """The rank of every suffix by its first bytes, and by how many: the largest 8 * 2**k below ``length``.

    Suffixes are sorted by eight bytes, then by prefix doubling, where only those still tied move.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys, depth = np.zeros(n, np.uint64), min(8, length)
    for k in range(depth):
        keys = keys << np.uint64(8) | padded[k : n + k]
    order, places = np.argsort(keys, kind="stable"), np.arange(n)
    keys = keys[order]
    rank = np.zeros(n + 1, np.int64)  # the end of the data ranks as its smallest suffix
    tied, suffixes = places, order
    while True:
        head = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(head, tied, 0))
        if depth * 2 > length:
            return rank, depth
        more = ~(head & np.append(head[1:], True))
        tied, suffixes = tied[more], suffixes[more]
        if not len(tied):
            return rank, depth
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + depth, n)]
        sort = np.argsort(keys, kind="stable")
        keys, suffixes = keys[sort], suffixes[sort]
        depth *= 2


def compare_phrases(length: int) -> Callable[[pa.Table], pa.Table]:
    """For each phrase of a bucket, the runs of windows that another phrase holds too."""

    def compare(group: pa.Table) -> pa.Table:
        data, sizes = unpacked(group, "items", np.uint8), unpacked(group, "sizes", np.int64)
        names = unpacked(group, "names", np.int64)
        shards = np.repeat(group.column("shard").to_numpy(), [len(x) // 8 for x in group.column("names").to_pylist()])
        begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        phrase = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        window = begins[phrase] + offset
        rank, depth = prefix_ranks(data, length)
        # Ranks at these steps cover the window; equal windows have equal ranks at all of them.
        steps = [*range(0, length - depth, depth), length - depth]
        equal = rank[window + steps[0]]
        for step in steps[1:]:
            _, equal = np.unique(equal * (len(data) + 1) + rank[window + step], return_inverse=True)
        _, which, times = np.unique(equal, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        first = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(phrase[again]) != 0)])[: len(again)]
        last = np.append(first[1:], True)[: len(again)]
        k = phrase[again[first]]
        columns = [pa.array(shards[k], pa.int32()), pa.array(names[k]), pa.array(offset[again[first]]), pa.array(offset[again[last]] + 1)]
        return pa.table(columns, ["shard", "name", "start", "end"])

    return compare


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes found elsewhere too.

    Columns: ``id``, ``n_bytes``, ``spans`` (removed runs of bytes, from and to) and ``kept`` (the
    remaining bytes). Matches stay inside a text, may overlap, and are judged on the input. NULL
    counts as empty. Rows that repeat a text repeat each other, so both lose it.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gram = max(length * 16 // 100, 1)

    def prepare(texts: pa.Table) -> tuple[Windows, np.ndarray]:
        data, offsets = utf8(texts.column("text"))
        return Windows(data, offsets, length, (gram,), False, BYTE_VALUES), np.zeros(len(data), np.int8)

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        windows, _ = prepare(texts)
        compared = told.column("name").is_valid()
        windows.advance(by_level(told.filter(pc.invert(compared)), 1))
        starts, _, _, names = windows.cells(gram)
        told = told.filter(compared)
        order = np.argsort(names)
        at = starts[order[np.searchsorted(names[order], told.column("name").to_numpy().view(np.uint64))]]
        windows.settled |= covered(at + told.column("start").to_numpy(), at + told.column("end").to_numpy(), len(windows.values))
        gone, (data, offsets) = windows.items(), utf8(texts.column("text"))
        spans, kept = [], []
        for start, end in zip(offsets, offsets[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[start:end], [False]]).astype(np.int8)))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(data[start:end][~gone[start:end]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [texts.column("id"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())]
        return pa.table(columns, ["id", "n_bytes", "spans", "kept"])

    shards = Shards(docs)
    settled = shards.find(prepare, 1, False)
    compared = shards.open_cells(prepare, settled).groupBy("bucket").applyInArrow(compare_phrases(length), "shard int, name long, start long, end long")
    told = settled.unionByName(materialize(compared), allowMissingColumns=True)
    kind = docs.schema["id"].dataType.simpleString()
    return shards.finish(told, cut, f"id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, and how much went."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
