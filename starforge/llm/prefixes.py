"""The prefix trie of conversations, built from whole sequences.

A node is a distinct sequence of first turns. Conversations with the same turns collapse into one
weighted sequence. Sequences that are proper prefixes of others are dropped by an anti join, which
leaves the leaves; and each sequence's weight is added to all its prefixes.

Turns are told apart by two 64-bit hashes, so texts are never shuffled. The hash of a prefix is a
polynomial in the hashes of its turns. It is summed up within range partitions, and a conversation
that spans several of them gets the missing beginning afterwards; so it may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starforge.llm.joins import spread_join, with_id
from starforge.llm.texts import INVERSE, MULTIPLIER, powers
from starforge.operators.keys import assign_surrogate_keys, materialize

LIST_IDS = 10_000
NODE = "struct<depth:long,a:long,b:long>"
ROOT = f"CAST(named_struct('depth', 0L, 'a', 0L, 'b', 0L) AS {NODE})"
WORD = 1 << 64


def _summed(values: np.ndarray, first: np.ndarray, start: int, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Prefix hashes of runs of turns; ``first`` is each row's first row of its run, and the run at 0 goes on from ``start``."""
    at = np.arange(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * backward[at])])
    out = (sums[1:] - sums[first]) * forward[at]
    return out + np.where(first == 0, np.uint64(start) * forward[at + 1], np.uint64(0))


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn's prefix: ``depth``, hashes ``a`` and ``b`` and code points ``upto``, counted from the start of its conversation or partition ``part``."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, depth, a, b, upto = None, 0, 0, 0, 0
        forward, backward = powers(MULTIPLIER, 1), powers(INVERSE, 1)
        for batch in filter(len, batches):
            n = len(batch)
            if n >= len(forward):
                forward, backward = powers(MULTIPLIER, n + 1), powers(INVERSE, n + 1)
            ids = batch.column("id")
            if ids[0] != last:
                depth = a = b = upto = 0
            ends = pc.run_end_encode(ids).run_ends.to_numpy()
            first = np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
            run = first == 0
            chars = batch.column("chars").to_numpy()
            hashes = [_summed(batch.column(name).to_numpy().view(np.uint64), first, start, forward, backward) for name, start in (("a", a), ("b", b))]
            depths = np.arange(n) - first + 1 + np.where(run, depth, 0)
            sums = np.concatenate([[0], np.cumsum(chars)])
            total = sums[1:] - sums[first] + np.where(run, upto, 0)
            last, depth, a, b, upto = ids[n - 1], int(depths[-1]), int(hashes[0][-1]), int(hashes[1][-1]), int(total[-1])
            columns = [ids, pa.array(np.full(n, part)), pa.array(depths), *(pa.array(h.view(np.int64)) for h in hashes), batch.column("a"), batch.column("b"), pa.array(chars), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "depth", "a", "b", "last_a", "last_b", "chars", "upto"])

    schema = with_id(turns.schema["id"].dataType, "part long, depth long, a long, b long, last_a long, last_b long, chars long, upto long")
    ordered = turns.repartitionByRange("id", "turn", "a", "b").sortWithinPartitions("id", "turn", "a", "b")
    return materialize(ordered.select("id", "a", "b", "chars").mapInArrow(scanned, schema))


def _continued(scanned: DataFrame) -> DataFrame:
    """The same for whole conversations, with ``node`` and ``up``, the prefixes with and without the turn."""
    state = F.struct("depth", "a", "b", "upto")
    # One row per partition reaches the driver.
    bounds = scanned.groupBy("part").agg(F.min("id").alias("first"), F.max(F.struct(F.col("id"), state.alias("state"))).alias("last")).orderBy("part").collect()
    missing, before, carry = {}, None, (0, 0, 0, 0)
    for row in bounds:
        begun = carry if before is not None and row.first == before else (0, 0, 0, 0)
        if any(begun):
            missing[row.part] = (row.first, begun)
        depth, a, b, upto = row.last.state
        if row.first != row.last.id:
            begun = (0, 0, 0, 0)
        grown = pow(MULTIPLIER, depth, WORD)
        carry = (begun[0] + depth, (begun[1] * grown + a) % WORD, (begun[2] * grown + b) % WORD, begun[3] + upto)
        before = row.last.id

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, upto, part = (batch.column(name).to_numpy().copy() for name in ("depth", "upto", "part"))
            a, b, last_a, last_b = (batch.column(name).to_numpy().copy().view(np.uint64) for name in ("a", "b", "last_a", "last_b"))
            for k in np.unique(part):
                if int(k) in missing:
                    first, begun = missing[int(k)]
                    rows = np.flatnonzero(pc.equal(batch.column("id"), first).to_numpy(zero_copy_only=False) & (part == k))
                    exponents, which = np.unique(depth[rows], return_inverse=True)
                    grown = np.array([pow(MULTIPLIER, int(e), WORD) for e in exponents], np.uint64)[which]
                    a[rows] += np.uint64(begun[1] % WORD) * grown
                    b[rows] += np.uint64(begun[2] % WORD) * grown
                    depth[rows] += begun[0]
                    upto[rows] += begun[3]
            node = [depth, a.view(np.int64), b.view(np.int64)]
            up = [depth - 1, ((a - last_a) * np.uint64(INVERSE)).view(np.int64), ((b - last_b) * np.uint64(INVERSE)).view(np.int64)]
            structs = [pa.StructArray.from_arrays([pa.array(x) for x in key], ["depth", "a", "b"]) for key in (node, up)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *structs, batch.column("chars"), pa.array(upto)], ["id", "node", "up", "chars", "upto"])

    schema = with_id(scanned.schema["id"].dataType, f"node {NODE}, up {NODE}, chars long, upto long")
    return materialize(scanned.mapInArrow(joined, schema))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends (``id``, ``node``).

    A node has its key ``node``, its smallest conversation ``id``, ``depth``, the ``parent`` node's
    smallest conversation (NULL for the root), ``n_convs`` that begin with it, ``n_children``,
    ``n_leaves`` below or at it, and ``saved``: the code points that storing its subtree's turns
    once instead of per conversation saves.

    ``conversations`` lists ids that may have no turns; those end at the root. Turns go by
    ``turn_col``, NULL first; turns that share a number go by their hash. NULL roles and texts count
    as empty. Rows with a NULL id belong to no conversation. Without conversations there is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.length(text).cast("long").alias("chars"),
    ).where("id IS NOT NULL")
    steps = _continued(_prefix_hashes(rows))

    whole = steps.select("id", "node", "upto")
    if conversations is not None:
        whole = whole.unionByName(conversations.select(F.col(id_col).alias("id"), F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("upto")).where("id IS NOT NULL"))
    ends = materialize(whole.groupBy("id").agg(F.max(F.struct("node", "upto")).alias("end")).select("id", "end.node", "end.upto"))
    sequences = ends.groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.max("upto").alias("total"))

    # The smallest conversation of a node owns it, so that each node's text is counted once.
    nodes = materialize(steps.groupBy("node").agg(F.min("id").alias("id"), F.min("up").alias("up"), F.min("chars").alias("chars")))
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    leaves = sequences.join(children, "node", "left_anti").select("node", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("id").agg(F.sum("chars").alias("owned"))
    sequences = sequences.join(leaves, "node", "left").join(owned, "id", "left").select(
        "id", "node", "weight", "total", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("owned", F.lit(0)).alias("owned"), F.col("node.depth").alias("length")
    )
    sequences = materialize(sequences)

    weighted = spread_join(steps.select("id", "node", (F.col("upto") - F.col("chars")).alias("before")), sequences.drop("node"), "id", "length")
    roots = sequences.select("id", F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("before"), "weight", "total", "leaf", "owned", "length")
    rest = F.col("total") - F.col("before")
    sums = weighted.where("weight IS NOT NULL").unionByName(roots).groupBy("node").agg(
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum(F.col("weight") * rest - F.col("owned")).alias("saved"),
        F.min(F.struct("id", (F.col("owned") - rest).alias("above"))).alias("owner"),
    )
    found = sums.join(nodes.select("node", "up"), "node", "left").join(children, "node", "left").select(
        "node", "up", F.col("owner.id").alias("id"), "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        # The owner stores only what lies in this subtree.
        (F.col("saved") + F.col("owner.above")).alias("saved"),
    )
    found = materialize(found)
    parents = found.select(F.col("node").alias("up"), F.col("id").alias("parent"), F.col("n_children").alias("size"))
    trie = spread_join(found, parents, "up", "size")
    return trie.select("node", "id", F.col("node.depth").alias("depth"), "parent", "n_convs", "n_children", "n_leaves", "saved"), ends.select("id", "node")


def id_digests(ends: DataFrame) -> DataFrame:
    """For every ``node`` with ends, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in pieces of up to ``LIST_IDS`` first. Only the digest itself, which has no
    parts, reads a node's pieces one after the other.
    """
    placed = assign_surrogate_keys(ends.select("node", "id"), ["node", "id"], "place")
    pieces = placed.groupBy("node", F.floor(F.col("place") / LIST_IDS).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    nodes.append(last)
                    digests.append(digest.hexdigest())
                last, digest = node, hashlib.sha256(ids.encode())
            yield _digest_rows(nodes, digests)
        if last is not None:
            yield _digest_rows([last], [digest.hexdigest()])

    schema = StructType([StructField("node", ends.schema["node"].dataType), *StructType.fromDDL("digest string").fields])
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(digested, schema)


def _digest_rows(nodes: list[dict], digests: list[str]) -> pa.RecordBatch:
    kind = pa.struct([(name, pa.int64()) for name in ("depth", "a", "b")])
    return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(digests, pa.string())], ["node", "digest"])
