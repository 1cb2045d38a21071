"""Exact search for repeated windows across a corpus, without a row for every window.

Texts are dealt to shards of a few megabytes. A shard cuts its windows into cells: runs of windows
whose n-gram of smallest hash is the same one. Equal windows have equal smallest hashes, wherever they stand,
so a window can only repeat inside cells that share it, their ``core``. Each cell also has a hash of
all it covers, its ``name``. Per round, shards send cores and names to buckets, which answer:

* a name that occurs elsewhere settles all windows of its cells at once;
* a core under several names needs a finer look, by one cell of each name: in another round with
  longer n-grams, or by comparing the cells' contents, which ``Shards.open_cells`` brings together.

A name is sent once per shard, however often it occurs there, so frequent passages stay small.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.joins import packed
from starforge.llm.texts import BACKWARD, FORWARD, MULTIPLIER, gather, mix
from starforge.operators.keys import materialize
from starforge.session import scratch_dir

SHARD_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
PIECE = 1 << 19
LONGEST_CELL = 512

SETTLED, LOOK = 1, 2
SENT = "bucket int, shard int, cores binary, names binary, vals binary"
CELLS = "bucket int, cores binary, names binary, orders binary, sizes binary, items binary, shard int"
ANSWER = "shard int, level int, names binary, states binary"


class Windows:
    """The windows of ``length`` items in a shard's sequences, and what is known of each.

    ``values`` has a 64-bit hash for every item, or numbers that ``table`` turns into such;
    ``offsets`` has the sequences' bounds.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray, length: int, grams: tuple[int, ...], keep_first: bool, table: np.ndarray | None = None):
        self.values, self.length, self.grams, self.keep_first, self.table = values, length, grams, keep_first, table
        self.open = np.zeros(len(values), bool)
        for start, end in zip(offsets, offsets[1:]):
            self.open[start : max(end - length + 1, start)] = True
        self.settled = np.zeros(len(values), bool)

    def cells(self, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and one past the last window of every cell of open windows, its core and name."""
        found = []
        for low in range(0, len(self.values), PIECE):
            here = np.flatnonzero(self.open[low : low + PIECE])
            if not len(here):
                continue
            part = self.values[low : low + PIECE + self.length - 1]
            part = part if self.table is None else self.table[part]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * FORWARD[: len(part)], out=sums[1:])
            hashes = mix((sums[gram:] - sums[:-gram]) * BACKWARD[: len(part) - gram + 1])
            least = sliding_least(hashes, self.length - gram + 1)
            leaves = (hashes[: len(least)] == least)[here]
            least = least[here]
            fresh = np.concatenate([[True], (np.diff(here) != 1) | (np.diff(least) != 0) | leaves[:-1]])
            begun = np.maximum.accumulate(np.where(fresh, here, 0))
            fresh |= (here - begun) % LONGEST_CELL == 0
            starts, ends = here[fresh], here[np.append(fresh[1:], True)] + 1
            size = ends + self.length - 1 - starts
            names = (sums[starts + size] - sums[starts]) * BACKWARD[starts] + size.astype(np.uint64) * np.uint64(MULTIPLIER)
            found.append((starts + low, ends + low, least[fresh], mix(names)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def advance(self, answers: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Apply the answers of past rounds; what to send in the next: core, name, place, count."""
        for level, gram in enumerate(self.grams):
            starts, ends, cores, names = self.cells(gram)
            distinct, first, which, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            if level == len(answers):
                return cores[first], distinct, starts[first], counts
            known, states = answers[level]
            state = np.zeros(len(distinct), np.uint8)
            if len(known):
                at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
                state = np.where(known[at] == distinct, states[at], 0)
            state, lead = state[which], np.zeros(len(names), bool)
            lead[first] = True
            done = (state & SETTLED > 0) | (~lead if self.keep_first else False)
            self.settled |= covered(starts[done], ends[done], len(self.values))
            look = (state & LOOK > 0) & lead
            self.open = covered(starts[look], ends[look], len(self.values))
        return None

    def items(self) -> np.ndarray:
        """Which items a settled window covers."""
        starts = np.flatnonzero(self.settled)
        return covered(starts, starts + self.length, len(self.values))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the intervals."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth, out=depth)[:size] > 0


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width``, by doubling."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


Prepare = Callable[[pa.Table], tuple[Windows, np.ndarray]]


class Shards:
    """A corpus dealt to shards, in a table bucketed by shard so that no later step moves texts."""

    def __init__(self, docs: DataFrame):
        """``docs`` has ``id`` and ``text``."""
        spark = docs.sparkSession
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.buckets = size // BUCKET_BYTES + 1
        shards = size // SHARD_BYTES + 1
        files = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (4 * BUCKET_BYTES)))
        name = f"shards_{uuid.uuid4().hex}"
        dealt = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int").alias("shard"), "id", "text")
        writer = dealt.repartition(files, "shard").write.bucketBy(files, "shard").sortBy("shard")
        writer.option("path", scratch_dir(spark, "shards")).option("compression", "zstd").saveAsTable(name)
        self.texts = spark.table(name)

    def find(self, prepare: Prepare, rounds: int, keep_first: bool) -> DataFrame:
        """All buckets' answers to the shards, after the given number of rounds.

        ``prepare`` turns a shard's rows into its windows and, per item, the order of its text. With
        ``keep_first``, a window is settled where an equal one stands earlier, by order and then
        by shard; without, where there is any equal one.
        """
        answers = self.texts.sparkSession.createDataFrame([], ANSWER)
        for level in range(rounds):
            sent = self._with(answers, question(prepare, level, self.buckets, keep_first), SENT)
            told = sent.groupBy("bucket").applyInArrow(answer(level, keep_first), ANSWER)
            answers = answers.unionByName(materialize(told))
        return answers

    def open_cells(self, prepare: Prepare, answers: DataFrame) -> DataFrame:
        """The contents of the cells that need a finer look, with equal cores in one bucket.

        Columns of packed values: ``cores``, ``names``, ``orders``, ``sizes`` and ``items``.
        """
        return self._with(answers, send_cells(prepare, self.buckets * 4), CELLS)

    def finish(self, answers: DataFrame, rows: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``rows`` to each shard's texts and answers."""
        return self._with(answers, rows, schema)

    def _with(self, answers: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(function, schema)


def question(prepare: Prepare, level: int, buckets: int, keep_first: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a shard sends to the buckets in round ``level``."""

    def ask(texts: pa.Table, answered: pa.Table) -> pa.Table:
        windows, order = prepare(texts)
        cores, names, places, counts = windows.advance(by_level(answered, level))
        values = order[places] if keep_first else np.minimum(counts, 2)
        bucket = (cores >> np.uint64(32)) % np.uint64(buckets)
        sort = np.lexsort((values, bucket))
        cuts = np.searchsorted(bucket[sort], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        columns = [cores.astype(np.uint32), names, values.astype(np.int64)]
        packed = [pa.array([x[sort[cuts[b] : cuts[b + 1]]].tobytes() for b in full], pa.binary()) for x in columns]
        shard = pa.array(np.full(len(full), texts.column("shard")[0].as_py()), pa.int32())
        return pa.table([pa.array(full, pa.int32()), shard, *packed], ["bucket", "shard", "cores", "names", "vals"])

    return ask


def send_cells(prepare: Prepare, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What a shard sends of its cells that partly agree with others."""

    def send(texts: pa.Table, answered: pa.Table) -> pa.Table:
        windows, order = prepare(texts)
        windows.advance(by_level(answered, len(windows.grams)))
        starts, ends, cores, names = windows.cells(windows.grams[-1])
        sizes = ends - starts + windows.length - 1
        bucket = cores % np.uint64(buckets)
        sent = packed(bucket, buckets, {"cores": cores, "names": names, "orders": order[starts].astype(np.int64), "sizes": sizes})
        items = packed(np.repeat(bucket, sizes), buckets, {"items": gather(windows.values, starts, sizes)})
        shard = pa.array(np.full(len(sent), texts.column("shard")[0].as_py()), pa.int32())
        return sent.append_column("items", items.column("items")).append_column("shard", shard)

    return send


def by_level(answered: pa.Table, rounds: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A shard's answers of each past round: names in order, and the state of each."""
    levels = answered.column("level").to_numpy()
    out = []
    for level in range(rounds):
        part = answered.filter(pa.array(levels == level))
        names = np.frombuffer(b"".join(part.column("names").to_pylist()), np.uint64)
        states = np.frombuffer(b"".join(part.column("states").to_pylist()), np.uint8)
        order = np.argsort(names)
        out.append((names[order], states[order]))
    return out


def answer(level: int, keep_first: bool) -> Callable[[pa.Table], pa.Table]:
    """What a bucket tells the shards about the names they sent."""

    def decide(group: pa.Table) -> pa.Table:
        packed = {c: group.column(c).to_pylist() for c in ("cores", "names", "vals")}
        cores, names, values = (np.frombuffer(b"".join(packed[c]), t) for c, t in (("cores", np.uint32), ("names", np.uint64), ("vals", np.int64)))
        shards = np.repeat(group.column("shard").to_numpy(), [len(x) // 8 for x in packed["names"]])
        order = np.lexsort((shards, values, names, cores))
        cores, names, values, shards = cores[order], names[order], values[order], shards[order]
        new_core = np.concatenate([[True], np.diff(cores) != 0])
        first = new_core | np.concatenate([[True], np.diff(names) != 0])
        kinds = np.add.reduceat(first, np.flatnonzero(new_core))[np.cumsum(new_core) - 1]
        if keep_first:
            settled = ~first
        else:
            settled = np.add.reduceat(values, np.flatnonzero(first))[np.cumsum(first) - 1] > 1
        states = (settled * SETTLED + (first & (kinds > 1)) * LOOK).astype(np.uint8)
        told = np.flatnonzero(states)
        told = told[np.argsort(shards[told], kind="stable")]
        each, cuts = np.unique(shards[told], return_index=True)
        cuts = np.append(cuts, len(told))
        columns = [pa.array([x[told[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (names, states)]
        return pa.table([pa.array(each, pa.int32()), pa.array(np.full(len(each), level), pa.int32()), *columns], ["shard", "level", "names", "states"])

    return decide
