"""Finding benchmark passages in documents through an FM-index of every shard of text.

A shard is a slice of a few megabytes of documents. Its words become numbers of the benchmark's
vocabulary; runs of words that no benchmark text has become a single gap. From the suffix array of
that sequence come its Burrows-Wheeler transform, held in a wavelet matrix, and suffix positions
sampled at regular text places. All benchmark windows are then searched backwards at once, and
their occurrences located by stepping to the next sampled position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.joins import with_id
from starforge.llm.lookup import KeyTable
from starforge.llm.texts import ALPHANUMERIC, LOWER_VALUES, gather, slices, utf8, word_hashes, words
from starforge.sources.tables import read_table

WINDOW = 10
SAMPLE_STEP = 8
PART_CHARS = 16 << 20

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; each round sorts only those still tied."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1  # the end sorts before everything
    head = np.concatenate([[True], np.diff(symbols[order]) != 0])
    places = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(head, places, 0))
    length = 1
    while True:
        alone = head & np.append(head[1:], True)
        tied = places[~alone]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 2) + rank[np.minimum(suffixes + length, n)] + 1
        sort = np.argsort(keys, kind="stable")
        order[tied] = suffixes = suffixes[sort]
        keys = keys[sort]
        head = np.concatenate([[True], np.diff(keys) != 0])
        rank[suffixes] = np.maximum.accumulate(np.where(head, tied, 0))
        places = tied
        length *= 2


class FmIndex:
    """Counts and locates sequences of symbols (1 and up; 0 is a gap) in one text."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        text = np.append(symbols + 1, 0)  # 0 ends the text
        order = suffix_array(text)
        last = text[order - 1]
        self.bits = max(int(text.max()).bit_length(), 1)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        self.ranks, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            ones = last >> bit & 1
            self.ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.int32))
            self.zeros.append(int(n + 1 - ones.sum()))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        sampled = order % SAMPLE_STEP == 0
        self.sampled, self.upto = sampled, np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where ``symbols`` put before the suffixes ahead of ``rows`` would begin."""
        start = np.zeros_like(rows)
        for level, (ranks, zeros) in enumerate(zip(self.ranks, self.zeros)):
            one = (symbols >> self.bits - 1 - level & 1).astype(bool)
            at_rows, at_start = ranks[rows], ranks[start]
            rows = np.where(one, zeros + at_rows, rows - at_rows)
            start = np.where(one, zeros + at_start, start - at_start)
        return self.before[symbols] + rows - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For patterns in rows, aligned right: the first and one past the last matching suffix."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.sampled), np.int64)
        here = np.arange(len(patterns))
        for back in range(1, patterns.shape[1] + 1):
            here = here[(lengths[here] >= back) & (low[here] < high[here])]
            symbols = patterns[here, -back] + 1
            low[here], high[here] = self.step(symbols, low[here]), self.step(symbols, high[here])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, walking back to a sampled one."""
        out, here, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(here):
            done = self.sampled[rows]
            out[here[done]] = self.samples[self.upto[rows[done]]] + steps
            here, rows = here[~done], rows[~done]
            at, symbols = rows, np.zeros_like(rows)
            for level, (ranks, zeros) in enumerate(zip(self.ranks, self.zeros)):
                one = ranks[at + 1] - ranks[at]
                symbols |= one.astype(np.int64) << self.bits - 1 - level
                at = np.where(one == 1, zeros + ranks[at], at - ranks[at])
            rows = self.step(symbols, rows)
            steps += 1
        return out


class Passages:
    """The windows of benchmark texts: every run of ``WINDOW`` words, or a shorter text whole."""

    def __init__(self, ids: list[str], texts: list[str]):
        self.ids = np.array([*ids, None], object)[:-1]
        data, offsets = utf8(pa.array(texts, pa.string()))
        starts, ends, upto = words(data, offsets, ALPHANUMERIC)
        vocabulary, numbers = np.unique(word_hashes(data, starts, ends, LOWER_VALUES), return_inverse=True)
        self.vocabulary = KeyTable(vocabulary)
        rows, lengths, items = [], [], []
        for item, (a, b) in enumerate(zip(upto, upto[1:])):
            size = min(WINDOW, b - a)
            for at in range(a, b - size + 1 if size else a):
                rows.append(np.concatenate([np.zeros(WINDOW - size, np.int64), numbers[at : at + size] + 1]))
                lengths.append(size)
                items.append(item)
        table = np.array(rows, np.int64).reshape(-1, WINDOW)
        self.windows, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(1)
        order = np.argsort(which.reshape(-1), kind="stable")
        self.items = np.array(items, np.int64)[order]
        self.items_upto = np.searchsorted(which.reshape(-1)[order], np.arange(len(self.windows) + 1))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text its range of words; and for all occurrences: first word, length, window."""
        starts, ends, upto = words(data, offsets, ALPHANUMERIC)
        numbers = self.vocabulary.find(word_hashes(data, starts, ends, LOWER_VALUES)).astype(np.int64) + 1
        # A gap before each text's first word keeps windows inside one text.
        begins = np.unique(upto[:-1])
        symbols, places = np.insert(numbers, begins, 0), np.insert(np.arange(len(numbers)), begins, -1)
        keep = (symbols > 0) | np.append(True, symbols[:-1] > 0)[: len(symbols)]
        symbols, places = symbols[keep], places[keep]
        index = FmIndex(symbols)
        low, high = index.search(self.windows, self.lengths)
        counts = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(counts)), counts)
        rows = gather(np.arange(len(symbols) + 1), low, counts)
        return upto, places[index.locate(rows)], self.lengths[window], window


def _search(passages: Passages, batch: pa.RecordBatch) -> list[tuple[int, set, list]]:
    """For every text of a batch: number of words, items found, and merged spans of words."""
    upto, first, length, window = passages.find(*utf8(batch.column("text")))
    text = np.searchsorted(upto, first, side="right") - 1
    order = np.lexsort((first, text))
    found = [(int(b - a), set(), []) for a, b in zip(upto, upto[1:])]
    for k, at, size, w in zip(text[order], first[order] - upto[text[order]], length[order], window[order]):
        _, items, spans = found[k]
        items.update(passages.ids[passages.items[passages.items_upto[w] : passages.items_upto[w + 1]]])
        if spans and at <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], int(at + size))
        else:
            spans.append([int(at), int(at + size)])
    return found


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Every document with the benchmark items found in it and the spans of words they cover.

    Columns: ``id``, ``text``, ``n_words``, ``n_hit`` (words covered), ``items`` (distinct ids as
    sorted strings) and ``spans`` (from, to). NULL texts have no words. A NULL item id counts as an
    empty string. The benchmark is shipped to the tasks in parts of about ``PART_CHARS``
    characters, each searched in all documents, so it may be of any size.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("start", pa.int32()), ("end", pa.int32())])
    found = source.selectExpr("id", "text", "0L AS n_words", "0L AS n_hit", "CAST(array() AS array<string>) AS items", "CAST(array() AS array<struct<start:int,end:int>>) AS spans")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shipped = spark.sparkContext.broadcast(([r.item for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            passages = Passages(*shipped.value)
            for batch in slices(batches):
                now = _search(passages, batch)
                earlier = zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist())
                spans, names = [], []
                for (_, items, new), (old_items, old) in zip(now, earlier):
                    spans.append(merged([*new, *((s["start"], s["end"]) for s in old)]) if old else new)
                    names.append(sorted({*items, *old_items}))
                columns = [
                    batch.column("id"), batch.column("text"), pa.array([n for n, _, _ in now], pa.int64()),
                    pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()), pa.array(names, pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct(list(schema)))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "n_hit", "items", "spans"])

        found = found.mapInArrow(search, with_id(source.schema["id"].dataType, f"text string, {FOUND}"))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
