"""Keeping only the first occurrence of every passage of words in a corpus.

Passages are matched by suffix automata of reference shards. An automaton of the whole corpus fits no
machine, and streaming every document past every shard's automaton takes quadratic time. So texts
are first cut into cells of windows that share their smallest n-gram (see ``repeats``). Cells equal
to an earlier one are settled at once. The others meet only cells with the same n-gram: these form
a reference shard, whose automaton grows in the order of the documents while each new cell is
streamed past it. Where the matching statistics reach the threshold, the passage stood earlier.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.automata import SuffixAutomaton
from starforge.llm.joins import unpacked
from starforge.llm.repeats import Shards, Windows, by_level
from starforge.llm.texts import NOT_SPACE, gather, utf8, word_hashes, words
from starforge.operators.keys import materialize
from starforge.sources.tables import read_table

LENGTH = 20
GRAM = 4


def read_words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a shard's texts, where words start and end in them, and each text's words."""
    data, offsets = utf8(texts.column("text"))
    return data, *words(data, offsets, NOT_SPACE)


def ordered(texts: pa.Table) -> pa.Table:
    return texts.sort_by([("id", "ascending"), ("text", "ascending")])


def stream_cells(length: int) -> Callable[[pa.Table], pa.Table]:
    """For each cell of a bucket, the windows that an earlier cell holds, as bits from its first."""

    def stream(group: pa.Table) -> pa.Table:
        cores, names, values = (unpacked(group, name, np.uint64) for name in ("cores", "names", "items"))
        orders, sizes = unpacked(group, "orders", np.int64), unpacked(group, "sizes", np.int64)
        shards = np.repeat(group.column("shard").to_numpy(), [len(x) // 8 for x in group.column("names").to_pylist()])
        begins = np.cumsum(sizes) - sizes
        found, core, automaton = [], None, SuffixAutomaton()
        for k in np.lexsort((begins, shards, orders, cores)):
            if cores[k] != core:
                core, automaton = cores[k], SuffixAutomaton()
            sequence = values[begins[k] : begins[k] + sizes[k]].tolist()
            bits = sum(1 << end - length + 1 for end, size in enumerate(automaton.matches(sequence)) if size >= length)
            automaton.add(sequence)
            if bits:
                found.append((int(shards[k]), int(names[k]), bits))
        shard, name, bits = zip(*found) if found else ((), (), ())
        columns = [pa.array(shard, pa.int32()), pa.array(np.array(name, np.uint64).view(np.int64)), pa.array(bits, pa.int64())]
        return pa.table(columns, ["shard", "name", "bits"])

    return stream


def keep_first_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that lie in a run of ``length`` words found earlier.

    Columns: ``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space. Earlier means in a text with a smaller id, or before in the same text; matches may
    overlap and are judged on the input. Ids are integers; a NULL id comes last. Of texts with the
    same id, one counts as the earlier. NULL texts have no words.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # A cell has at most length - gram + 1 windows, which must fit the bits of a number.
    gram = max(min(GRAM, length), length - 62)

    def prepare(texts: pa.Table) -> tuple[Windows, np.ndarray]:
        texts = ordered(texts)
        data, starts, ends, upto = read_words(texts)
        order = texts.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
        return Windows(word_hashes(data, starts, ends), upto, length, (gram,), True), np.repeat(order, np.diff(upto))

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        texts = ordered(texts)
        windows, _ = prepare(texts)
        streamed = told.column("name").is_valid()
        windows.advance(by_level(told.filter(pc.invert(streamed)), 1))
        starts, _, _, names = windows.cells(gram)
        told = told.filter(streamed).sort_by("name")
        known, bits = told.column("name").to_numpy(), told.column("bits").to_numpy()
        if len(known):
            at = np.minimum(np.searchsorted(known, names.view(np.int64)), len(known) - 1)
            seen = np.where(known[at] == names.view(np.int64), bits[at], 0)
            for k in range(length - gram + 1):
                windows.settled[starts[seen >> k & 1 > 0] + k] = True
        gone, (data, starts, ends, upto) = windows.items(), read_words(texts)
        data, kept = np.append(data, np.uint8(0x20)), []
        for a, b in zip(upto, upto[1:]):
            stay = np.flatnonzero(~gone[a:b]) + a
            # Each word goes with the byte after it, which then becomes a space.
            sizes = ends[stay] - starts[stay] + 1
            line = gather(data, starts[stay], sizes).copy()
            line[np.cumsum(sizes) - 1] = 0x20
            kept.append(line[:-1].tobytes())
        upto_gone = np.concatenate([[0], np.cumsum(gone)])
        columns = [texts.column("id"), pa.array(np.diff(upto)), pa.array(np.diff(upto_gone[upto])), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, ["id", "n_words", "n_removed", "kept"])

    shards = Shards(docs)
    settled = shards.find(prepare, 1, True)
    streamed = materialize(shards.open_cells(prepare, settled).groupBy("bucket").applyInArrow(stream_cells(length), "shard int, name long, bits long"))
    told = settled.unionByName(streamed, allowMissingColumns=True)
    return shards.finish(told, cut, "id long, n_words long, n_removed long, kept string")


def documents_of_first_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's first-seen words, and how many went."""
    found = keep_first_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
