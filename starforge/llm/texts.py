"""Text columns of Arrow batches as byte arrays; word boundaries and hashes for whole slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words of letters, digits and everything beyond ASCII; and words between white space.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
LOWER_VALUES = BYTE_VALUES[LOWER]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 1 << 64))
        have += more
    return out[:n]


FORWARD = powers(MULTIPLIER, BLOCK_BYTES)
BACKWARD = powers(INVERSE, BLOCK_BYTES + 1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and len + 1 offsets into them. NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, index, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(index, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``limit`` bytes of text, or of one row where a single text is longer."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text its range of words (len + 1 offsets).

    A word is a maximal run of bytes for which the table ``inside`` is true; texts never share one.
    """
    held = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], held[:-1]]) if len(held) else held
    starts = np.flatnonzero(held & (~before | first[:-1]))
    after = np.concatenate([held[1:], [False]]) if len(held) else held
    ends = np.flatnonzero(held & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``LOWER_VALUES`` ignores the case of A to Z.

    A word's hash is a polynomial in its bytes, taken as a difference of prefix sums. Long inputs
    go in blocks, so the working arrays stay small; a word longer than a block is summed in parts.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = max(int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")), at)
        if end == at:
            out[at] = _long_hash(data[low : int(ends[at])], values)
            at += 1
            continue
        part = data[low : int(ends[end - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * FORWARD[: len(part)], out=sums[1:])
        s, e = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[e] - sums[s]) * BACKWARD[s]
        at = end
    return mix(out ^ (ends - starts).astype(np.uint64))


def _long_hash(data: np.ndarray, values: np.ndarray) -> np.uint64:
    total = 0
    for low in range(0, len(data), BLOCK_BYTES):
        part = data[low : low + BLOCK_BYTES]
        inner = int(np.sum(values[part] * FORWARD[: len(part)], dtype=np.uint64))
        total = (total + inner * pow(MULTIPLIER, low, 1 << 64)) % (1 << 64)
    return np.uint64(total)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive hashes (len - length + 1 of them).

    Runs of powers of two are combined by doubling, so the cost grows with log(length).
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, size = np.zeros(n, np.uint64), 0, hashes, 1
    rest = length
    while rest:
        if rest & 1:
            out = out * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + run[done : done + n]
            done += size
        rest >>= 1
        if rest:
            run = run[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + run[size:]
            size *= 2
    return mix(out)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` at ``starts`` with ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return data[:0]
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
