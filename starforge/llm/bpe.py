"""Byte-level BPE encoding and decoding by a table of merge ranks.

Texts are split without a regular expression. Each code point gets a class, classes are symbols of
a small automaton, and the automaton runs over a whole slice at once: every row of a block gets a
function from the state before it to the state after it, an associative scan composes those, and a
second pass marks where pieces begin. The result equals splitting by

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every distinct piece of a slice is merged once, all pieces of one length together.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import gather, slices, utf8, word_hashes
from starforge.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_BYTES = 1 << 20
LONG_PIECE = 64
CACHED_PIECES = 1 << 17
NO_RANK = 1 << 40
ROW = 64

LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, INNER_SPACE, LAST_BLANK, LAST_SPACE = range(8)
END, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For symbol and state: the next state, and whether a piece begins at the symbol.

    Symbols 8 to 15 are the first code points of a text, which always begin a piece.
    """
    goes, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    fresh = [LETTERS, NUMBERS, OTHERS, ONE_LEFT, TWO_LEFT, SPACES, BLANK, END]
    for symbol, state in enumerate(fresh):
        goes[[symbol, symbol + 8]] = state
    follows = {
        (LETTER, LETTERS): LETTERS, (LETTER, BLANK): LETTERS, (LETTER, ONE_LEFT): END, (LETTER, TWO_LEFT): ONE_LEFT,
        (NUMBER, NUMBERS): NUMBERS, (NUMBER, BLANK): NUMBERS, (INNER_SPACE, SPACES): SPACES,
    }
    follows |= {(s, t): OTHERS for s in (OTHER, APOSTROPHE_1, APOSTROPHE_2) for t in (OTHERS, BLANK)}
    for (symbol, state), after in follows.items():
        goes[symbol, state], begins[symbol, state] = after, False
    return goes, begins


GOES, BEGINS = _automaton()


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_SPACE for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", INNER_SPACE)):
        for found in regex.finditer(pattern, every):
            low, high = ord(found[0][0]), ord(found[0][-1])
            classes[low : high + 1] = kind
    return classes


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the byte at which each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    points = lead.copy()
    for low, high, keep, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0xF8, 0x07, 3)):
        here = np.flatnonzero((lead >= low) & (lead < high))
        value = lead[here] & keep
        for k in range(1, more + 1):
            value = value << 6 | padded[at[here] + k] & 0x3F
        points[here] = value
    return np.minimum(points, 0x10FFFF), at


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's symbol for each code point. ``first`` marks where texts begin."""
    kinds = code_point_classes()[points]
    n = len(points)
    ahead = np.concatenate([points, np.zeros(2, points.dtype)])
    ends = np.concatenate([first, np.ones(3, bool)])
    space = np.concatenate([kinds == INNER_SPACE, [True]])
    last = space[:n] & ~space[1:] & ~ends[1 : n + 1]
    out = np.where(last, np.where(points == 0x20, LAST_BLANK, LAST_SPACE), kinds).astype(np.uint8)
    quotes = np.flatnonzero(points == 0x27)
    one, two = ahead[quotes + 1], ahead[np.minimum(quotes + 2, n + 1)]
    inside = ~ends[quotes + 1]
    out[quotes[inside & np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    pairs = np.isin(one * 0x110000 + two.astype(np.int64), [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
    out[quotes[inside & ~ends[quotes + 2] & pairs]] = APOSTROPHE_2
    return out + 8 * first.astype(np.uint8)


def piece_starts(marks: np.ndarray) -> np.ndarray:
    """Where pieces begin among symbols, by composing the transition functions of whole rows."""
    n = len(marks)
    rows = np.concatenate([marks, np.full(-n % ROW, LAST_SPACE, np.uint8)]).reshape(-1, ROW)
    columns = np.ascontiguousarray(rows.T) * np.uint8(8)
    goes, begins = GOES.reshape(-1), BEGINS.reshape(-1)
    across = np.repeat(np.arange(8, dtype=np.uint8)[:, None], len(rows), 1)
    for column in columns:
        across = goes.take(across + column)
    across = np.ascontiguousarray(across.T)
    step = 1
    while step < len(rows):  # row i comes to hold the function of all rows up to i
        across[step:] = np.take_along_axis(across[step:], across[:-step], 1)
        step *= 2
    state = np.concatenate([[END], across[:-1, END]]).astype(np.uint8)
    found = np.empty(columns.shape, bool)
    for column, out in zip(columns, found, strict=True):
        at = state + column
        out[:] = begins.take(at)
        state = goes.take(at)
    return np.flatnonzero(found.T.reshape(-1)[:n])


class Vocabulary:
    """Token bytes by rank, and which token two neighbouring tokens join to."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.joined = {}
        self.cache = self._empty_cache()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None:
                    self.joined[a << 32 | b] = rank
        self.bits = max(len(self.joined) * 2, 16).bit_length()
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)
        keys, values = np.fromiter(self.joined, np.int64), np.fromiter(self.joined.values(), np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & len(self.keys) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair; a value above all ranks where a pair doesn't join."""
        keys = (left << 32 | right).reshape(-1)
        slots, out = self._slots(keys), np.full(len(keys), NO_RANK, np.int64)
        here = np.arange(len(keys))
        while len(here):
            held = self.keys[slots]
            hit = held == keys[here]
            out[here[hit]] = self.ranks[slots[hit]]
            on = ~hit & (held >= 0)
            here, slots = here[on], (slots[on] + 1) & len(self.keys) - 1
        return out.reshape(left.shape)

    def merge(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of one length, a row each; yields row numbers with their final tokens."""
        tokens, left = self.single[rows], np.arange(len(rows))
        ranks = self.ranks_of(tokens[:, :-1], tokens[:, 1:])
        while len(tokens) and tokens.shape[1] > 1:
            every = np.arange(len(tokens))
            best = ranks.argmin(1)
            rank = ranks[every, best]
            if (done := rank >= NO_RANK).any():
                yield left[done], tokens[done]
                tokens, ranks, left, best, rank = (x[~done] for x in (tokens, ranks, left, best, rank))
                every = every[: len(tokens)]
            n, width = tokens.shape
            tokens[every, best] = rank
            keep = np.ones((n, width), bool)
            keep[every, best + 1] = False
            tokens = tokens[keep].reshape(n, width - 1)
            keep[every, best + 1], keep[every, best] = True, False
            ranks = ranks[keep[:, :-1]].reshape(n, width - 2)
            for near in (best - 1, best):
                here = np.flatnonzero((near >= 0) & (near < width - 2))
                at = near[here]
                ranks[here, at] = self.ranks_of(tokens[here, at], tokens[here, at + 1])
        yield left, tokens

    def merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Merge one long piece, with its pairs in a heap by rank and place."""
        tokens = self.single[piece].tolist()
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if (r := self.joined.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j] = rank, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    x, y = tokens[left], tokens[right]
                    if (r := self.joined.get(x << 32 | y)) is not None:
                        heapq.heappush(heap, (r, left, x, y))
        return np.array([t for t in tokens if t >= 0], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts one after the other, and len + 1 offsets of each text's tokens."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        points, at = code_points(data)
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = at[piece_starts(symbols(points, first[at]))]
        ends = np.append(starts[1:], len(data))
        keys, sample, which, times = np.unique(
            word_hashes(data, starts, ends), return_index=True, return_inverse=True, return_counts=True
        )
        store, places, counts = self._tokens_of(data, keys, starts[sample], (ends - starts)[sample], times)
        tokens = gather(store, places[which], counts[which])
        upto = np.concatenate([[0], np.cumsum(counts[which])])
        return tokens, upto[np.searchsorted(starts, offsets)]

    def _tokens_of(self, data, keys, starts, sizes, times) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct pieces: a store of tokens, and each piece's place and count in it.

        Pieces met before come from the cache; the others are merged, and those that repeat join it.
        """
        known, store, known_places, known_counts = self.cache
        slot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[slot] == keys
        places, counts = known_places[slot], known_counts[slot]
        found, total = [store], len(store)
        new = np.flatnonzero(~hit)
        for size in np.unique(sizes[new]):
            here = new[sizes[new] == size]
            if size > LONG_PIECE:
                merged = ((np.array([i]), self.merge_long(data[starts[i] : starts[i] + size])[None]) for i in here)
            else:
                merged = ((here[rows], tokens) for rows, tokens in self.merge(data[starts[here][:, None] + np.arange(size)]))
            for pieces, tokens in merged:
                n, width = tokens.shape
                places[pieces], counts[pieces] = total + width * np.arange(n), width
                found.append(tokens.reshape(-1).astype(np.int32))
                total += n * width
        store = np.concatenate(found)
        add = new[(times[new] > 1) & (sizes[new] <= LONG_PIECE)]
        if len(known) + len(add) > CACHED_PIECES:
            self.cache = self._empty_cache()
        elif len(add):
            kept = gather(store, places[add], counts[add])
            ends = len(self.cache[1]) + np.cumsum(counts[add])
            joined = np.concatenate([known, keys[add]])
            order = np.argsort(joined, kind="stable")
            self.cache = (
                joined[order],
                np.concatenate([self.cache[1], kept]),
                np.concatenate([known_places, ends - counts[add]])[order],
                np.concatenate([known_counts, counts[add]])[order],
            )
        return store, places, counts

    @staticmethod
    def _empty_cache() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted piece hashes, tokens, and each piece's place and count; one entry stands for none."""
        return np.zeros(1, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for."""
        return gather(self.data, self.starts[tokens], self.lengths[tokens])


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a file with a base64 token and its rank on each line."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@cache
def _vocabulary(tokens: tuple[bytes, ...]) -> Vocabulary:
    return Vocabulary(list(tokens))


def encode(docs: DataFrame, ranks: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` of every text, without special tokens. NULL and empty texts have none."""
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tuple(ranks))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shipped.value)
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens, offsets = vocabulary.encode(*utf8(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "tokens"])

    return source.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens, to ``id`` and ``tokens``."""
    shipped = encoded.sparkSession.sparkContext.broadcast(tuple(ranks))
    source = encoded.select("id", "tokens")
    schema = f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>, decoded binary"

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = [np.asarray(row, np.int32) for row in (part.column("tokens")[i].values for i in range(part.num_rows))]
                texts = [vocabulary.decode(tokens).tobytes() for tokens in lists]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("tokens"), pa.array(texts, pa.binary())], ["id", "tokens", "decoded"])

    return source.mapInArrow(decoded, schema)


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded bytes.

    Without a path, the ranks come from the multilingual file in the folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    both = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
