"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``DEPTH`` bytes with the counts of the byte that
followed. A byte is coded in its longest known context; where that context never saw it, an escape
is paid and the next shorter one is tried, down to a uniform code over all bytes. Counts stay fixed
after training, so the code length of every node is worked out once, for all languages together,
and scoring a text is one table search per byte plus further ones for escapes. The language with
the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.lookup import KeyTable
from starforge.llm.texts import LOWER, slices, utf8
from starforge.sources.tables import read_table

DEPTH = 3
SAMPLE_ROWS = 8000
MAX_NODES = 1_000_000
EVIDENCE_BYTES = 64
UNKNOWN = "und"

# ASCII letters in lower case, bytes beyond ASCII as they are, all else as a space.
FOLDED = np.where((LOWER >= 0x61) & (LOWER <= 0x7A) | (LOWER >= 0x80), LOWER, 0x20).astype(np.uint8)


def contexts(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """For every byte, itself and the ``depth`` bytes before it as one number, the byte lowest.

    Places before a text's start count as zero bytes.
    """
    folded = FOLDED[data].astype(np.uint64)
    grams = folded.copy()
    for back in range(1, depth + 1):
        before = np.zeros_like(folded)
        before[back:] = folded[:-back]
        early = (offsets[:-1, None] + np.arange(back)).reshape(-1)
        ends = np.repeat(offsets[1:], back)
        before[early[early < ends]] = 0
        grams |= before << np.uint64(8 * back)
    return grams


class ContextTrees:
    """The frozen trees of all languages; ``bits`` gives code lengths."""

    def __init__(self, languages: list[str], nodes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``nodes`` has for each order the arrays (language number, gram, count)."""
        self.languages, self.orders = languages, []
        width = len(languages)
        for order in sorted(nodes):
            language, gram, count = nodes[order]
            grams, which = np.unique(gram, return_inverse=True)
            counts = np.zeros((len(grams), width))
            counts[which, language] = count
            parents, parent = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((len(parents), width)), np.zeros((len(parents), width))
            np.add.at(total, parent, counts)
            np.add.at(distinct, parent, counts > 0)
            room = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / room), 0)
            shorter = self.bits(grams & np.uint64((1 << 8 * order) - 1), order - 1)
            cost = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / room[parent]), escape[parent] + shorter)
            self.orders.append((KeyTable(grams), cost.astype(np.float32), KeyTable(parents), escape.astype(np.float32)))

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """The code length of each gram's last byte after the bytes before it, per language."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        here = np.arange(len(grams))
        while len(here) and order >= 0:
            table, cost, parents, escape = self.orders[order]
            at = table.find(grams)
            hit = at >= 0
            out[here[hit]] += cost[at[hit]]
            here, grams = here[~hit], grams[~hit]
            parent = parents.find(grams >> np.uint64(8))
            out[here] += np.where((parent >= 0)[:, None], escape[parent], 0)
            grams = grams & np.uint64((1 << 8 * order) - 1)
            order -= 1
        out[here] += 8
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The code length of every text in every language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        grams = contexts(data, offsets)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for at in range(0, len(grams), 1 << 17):
            bits, texts = self.bits(grams[at : at + (1 << 17)], DEPTH), text_of[at : at + (1 << 17)]
            low = texts[0]
            for k in range(len(self.languages)):
                sums = np.bincount(texts - low, bits[:, k])
                total[low : low + len(sums), k] += sums
        return total


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> ContextTrees:
    """Trees from the labelled rows of ``docs``.

    Counts come from about ``sample_rows`` whole texts of each language, chosen by a hash of the
    text, and the trees keep the ``MAX_NODES`` most frequent nodes, which bounds what is broadcast.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(1000).collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_rows / sizes[name]))]) if languages else None
    if not languages:
        return ContextTrees([], {})
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: k for k, name in enumerate(languages)}
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            lang = np.array([number[x] for x in batch.column("lang").to_pylist()], np.uint64)
            grams = contexts(data, offsets) | np.repeat(lang, np.diff(offsets)) << np.uint64(32)
            grams, counts = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])

    counted = chosen.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = counted.orderBy(F.desc("n"), "gram").limit(MAX_NODES).toArrow()
    gram, n = table.column("gram").to_numpy().astype(np.uint64), table.column("n").to_numpy()
    nodes = {}
    for order in range(DEPTH + 1):
        keys, which = np.unique(gram >> np.uint64(32) << np.uint64(32) | gram & np.uint64((1 << 8 * order + 8) - 1), return_inverse=True)
        nodes[order] = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), np.bincount(which, n)
    return ContextTrees(languages, nodes)


def identify(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` of every whole text.

    The score is the winner's share of the probability that the codes give all languages, as if
    the text had at most ``EVIDENCE_BYTES`` bytes. Texts that are NULL or hold no letter are
    ``und`` with score 0, and so is every text without a trained language. Equal code lengths go
    to the first language by name.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(trees)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("letters"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shipped.value
        names = np.array([*trees.languages, UNKNOWN], object)
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            known = batch.column("letters").fill_null(False).to_numpy(zero_copy_only=False)
            best, score, rate = np.full(len(known), -1), np.zeros(len(known)), np.zeros(len(known))
            if trees.languages:
                sizes = np.maximum(np.diff(offsets), 1)
                bits = trees.score(data, offsets)
                least = bits.min(1)
                odds = 2.0 ** ((least[:, None] - bits) * np.minimum(1, EVIDENCE_BYTES / sizes)[:, None])
                best = np.where(known, bits.argmin(1), -1)
                score, rate = np.where(known, 1 / odds.sum(1), 0), least / sizes
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)],
                ["id", "lang_pred", "score", "bits_per_byte"],
            )

    return source.mapInArrow(scored, schema)


def held_out(doc_id: Column) -> Column:
    """One id in three, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from trees trained on those not held out."""
    docs = read_table(spark, data_dir, "documents")
    trees = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, trees)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")
