"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over the words and word beginnings that set toxic texts apart. Word
beginnings let an unseen ending still match. A term's IDF counts in proportion to how much more
frequent it is in toxic examples, in whole steps, so words that are common everywhere weigh nothing.
The examples' vectors lie in an inverted index whose postings are cut into blocks with the largest
weight of each. A search bounds every block from those, opens the most promising first, and stops
when no other can hold a nearer example, so its neighbours are exact. They vote by their cosine.

Term 0 stands for any word. It is in every text, so its weight is low, and its frequency makes a
marked word weigh more in a short text than in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starforge.llm.joins import with_id
from starforge.llm.lookup import KeyTable
from starforge.llm.texts import ALPHANUMERIC, LOWER_VALUES, mix, slices, utf8, windows, word_hashes, words
from starforge.operators.keys import materialize
from starforge.sources.tables import read_table

PREFIXES = (4, 6, 8)
SAMPLE_ROWS = 20_000
FAMILY_WORDS, FAMILY_HASHES = 3, 6
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.05
LIFT_BITS = 4  # a term 16 times as frequent with label 1 has its plain IDF as weight


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, case of A to Z ignored, and the text of each."""
    starts, ends, upto = words(data, offsets, ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(upto))
    found, texts = [word_hashes(data, starts, ends, LOWER_VALUES)], [text]
    for size in PREFIXES:
        longer = ends - starts > size
        found.append(word_hashes(data, starts[longer], starts[longer] + size, LOWER_VALUES))
        texts.append(text[longer])
    return np.concatenate(found), np.concatenate(texts)


class Neighbours:
    """An inverted index of labelled examples with block maxima.

    Examples with the same vector are one entry, which counts for all of them.
    """

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, examples: list[tuple[object, int, list[int], list[int]]], base_rate: float):
        """``examples`` holds id, label, term numbers and counts; ``idf`` has a value more than the
        vocabulary, for term 0; ``base_rate`` is the share of label 1 among all examples."""
        self.table, self.idf, self.base_rate = KeyTable(vocabulary), idf, base_rate
        entries: dict[bytes, list] = {}
        for name, label, numbers, counts in examples:
            numbers = np.array(numbers)
            weights = self.weights(numbers, np.array(counts))
            entry = entries.setdefault(numbers.tobytes() + weights.tobytes(), [numbers, weights, 0, 0, []])
            entry[2] += 1
            entry[3] += label
            if len(entry[4]) < NEIGHBOURS:
                entry[4].append(str(name))
        self.sizes = np.array([e[2] for e in entries.values()], float)
        self.votes = np.array([e[3] for e in entries.values()], float)
        self.ids = [e[4] for e in entries.values()]
        self.blocks = -(-len(entries) // BLOCK)
        lengths = [len(e[0]) for e in entries.values()]
        term = np.concatenate([np.zeros(0, int), *(e[0] for e in entries.values())])
        weight = np.concatenate([np.zeros(0), *(e[1] for e in entries.values())])
        example = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((example, term))
        term, self.example, self.weight = term[order], example[order], weight[order]
        block = term * self.blocks + self.example // BLOCK
        self.upto = np.searchsorted(block, np.arange(len(idf) * self.blocks + 1))
        self.largest = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.largest, block, self.weight)
        self.largest = self.largest.reshape(len(idf), self.blocks)
        self.answers: dict[bytes, tuple[float, list]] = {}

    def weights(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of one text, scaled to length one. Frequencies count by powers of two."""
        weights = (1 + np.floor(np.log2(counts))) * self.idf[numbers]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of the nearest examples and their cosines, with all as near as the last of them."""
        bounds = weights @ self.largest[numbers]
        order = np.argsort(-bounds, kind="stable")
        found, cosines, least = np.zeros(0, int), np.zeros(0), 0.0
        at, width = 0, 4
        while at < len(order) and bounds[order[at]] > 0 and bounds[order[at]] >= least - 1e-9:
            opened = order[at : at + width]
            lists = (numbers[:, None] * self.blocks + opened).reshape(-1)
            sizes = self.upto[lists + 1] - self.upto[lists]
            places = np.repeat(self.upto[lists] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            query = np.repeat(np.repeat(weights, len(opened)), sizes)
            examples, which = np.unique(self.example[places], return_inverse=True)
            found = np.concatenate([found, examples])
            cosines = np.concatenate([cosines, np.bincount(which, query * self.weight[places], len(examples))])
            cosines = np.round(cosines, 9)
            best = np.lexsort((found, -cosines))
            found, cosines = found[best], cosines[best]
            enough = int(np.searchsorted(np.cumsum(self.sizes[found]), NEIGHBOURS))
            if enough < len(found):
                least = cosines[enough]
                found, cosines = found[cosines >= least], cosines[cosines >= least]
            at, width = at + width, width * 2
        return found, cosines

    def shares(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """How much of a vote each entry's examples have: all as near as the last share the votes still open."""
        last = cosines == cosines.min(initial=2)
        open_votes = max(NEIGHBOURS - self.sizes[found[~last]].sum(), 0)
        return np.where(last, min(open_votes / max(self.sizes[found[last]].sum(), 1), 1), 1)

    def score(self, numbers: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """The votes for label 1 by squared cosine, and the ids of the examples that voted."""
        if not len(numbers) or not len(self.ids):
            return self.base_rate, []
        weights = self.weights(numbers, counts)
        key = numbers.astype(np.int32).tobytes() + weights.tobytes()
        if key not in self.answers:
            if len(self.answers) >= 1 << 16:
                self.answers.clear()
            found, cosines = self.nearest(numbers, weights)
            near = cosines**2 * self.shares(found, cosines)
            score = (near @ self.votes[found] + PRIOR_WEIGHT * self.base_rate) / (near @ self.sizes[found] + PRIOR_WEIGHT)
            evidence = [name for k in found[:NEIGHBOURS] for name in self.ids[k]]
            self.answers[key] = min(max(float(score), 0.0), 1.0), evidence[:NEIGHBOURS]
        return self.answers[key]


def _counted(data: np.ndarray, offsets: np.ndarray, table: KeyTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known terms of all texts: number, count, and len + 1 offsets of each text's terms."""
    found, text = terms(data, offsets)
    number = table.find(found) + 1
    known = number > 0
    size = np.diff(words(data, offsets, ALPHANUMERIC)[2])
    pairs = np.concatenate([text[known] << 32 | number[known], np.repeat(np.arange(len(size)), size) << 32])
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs & 0xFFFFFFFF, counts, np.searchsorted(pairs >> 32, np.arange(len(offsets)))


def one_of_each_family(rows: DataFrame) -> DataFrame:
    """One row of those whose sets of word sequences agree in ``FAMILY_HASHES`` smallest hashes: the one with the smallest id.

    Copies and most near-copies of a text do. Counted one by one, they would make all its words
    look like marks of its label.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            starts, ends, upto = words(data, offsets, ALPHANUMERIC)
            hashes = word_hashes(data, starts, ends, LOWER_VALUES)
            family = np.zeros(batch.num_rows, np.uint64)
            for k, (a, b) in enumerate(zip(upto, upto[1:])):
                runs = windows(hashes[a:b], min(FAMILY_WORDS, b - a)) if b > a else hashes[:0]
                for seed in range(FAMILY_HASHES if len(runs) else 0):
                    family[k] = mix(family[k : k + 1] + mix(runs + np.uint64(seed)).min())[0]
            yield batch.append_column("family", pa.array(family.view(np.int64)))

    schema = StructType([*rows.schema.fields, StructField("family", LongType())])
    first = rows.mapInArrow(keyed, schema).groupBy("family", "label").agg(F.min(F.struct("id", "text")).alias("first"))
    return materialize(first.select("first.id", "first.text", "label"))


def fit(docs: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """An index of about ``sample_rows`` labelled rows, chosen by a hash of their text.

    The vocabulary has every term that is more frequent with label 1, by a likelihood ratio that
    chance reaches for about one term of all. Of copies and near-copies one row counts. Rows with a
    NULL label are skipped.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    total = rows.count()
    share = int(min(1.0, sample_rows / max(total, 1)) * (1 << 20))
    rows = one_of_each_family(rows.where(F.pmod(F.xxhash64("text", "id"), F.lit(1 << 20)) < share))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, text = terms(*utf8(batch.column("text")))
            label = batch.column("label").to_numpy()
            order = np.lexsort((text, found))
            found, text = found[order], text[order]
            once = np.concatenate([[True], (np.diff(found) != 0) | (np.diff(text) != 0)])[: len(found)]
            keys, which = np.unique(found[once], return_inverse=True)
            toxic = np.bincount(which, label[text[once]], len(keys)).astype(np.int64)
            both = np.bincount(which, minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(both)], ["term", "n1", "n"])

    counted = rows.mapInArrow(count, "term long, n1 long, n long").groupBy("term").agg(F.sum("n1").alias("n1"), F.sum("n").alias("n"))

    def part(seen: Column, size: int, rate: Column) -> Column:
        there = F.when(seen > 0, seen * F.log(seen / size / rate)).otherwise(0.0)
        missing = F.lit(float(size)) - seen
        return there + F.when(missing > 0, missing * F.log(missing / size / (1 - rate))).otherwise(0.0)

    least = NormalDist().inv_cdf(1 - 1 / max(counted.count(), 3)) ** 2
    rate = F.col("n") / max(n0 + n1, 1)
    evidence = 2 * (part(F.col("n1"), max(n1, 1), rate) + part(F.col("n") - F.col("n1"), max(n0, 1), rate))
    more = F.col("n1") * max(n0, 1) > (F.col("n") - F.col("n1")) * max(n1, 1)
    chosen = counted.where((F.col("n") < n0 + n1) & (evidence >= least) & more).orderBy("term").toArrow()
    seen, toxic = (chosen.column(c).to_numpy() for c in ("n", "n1"))
    lift = np.log2((toxic / max(n1, 1)) / ((seen - toxic + 0.5) / (n0 + 0.5)))
    weight = np.rint((np.log((n0 + n1 + 1) / (seen + 1)) + 1) * lift / LIFT_BITS)
    vocabulary = chosen.column("term").to_numpy().view(np.uint64)[weight > 0]
    idf = np.append(1.0, weight[weight > 0])
    shipped = spark.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = KeyTable(shipped.value)
        for batch in slices(batches):
            numbers, counts, upto = _counted(*utf8(batch.column("text")), table)
            lists = [pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], ["id", "label", "numbers", "counts"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(vectors, f"id {kind}, label int, numbers array<int>, counts array<int>")
    examples = found.where("size(numbers) > 0").toArrow().to_pydict()
    listed = sorted(zip(*examples.values()), key=lambda e: (e[0] is None, e[0] or 0, e[1:]))
    return Neighbours(vocabulary, idf, listed, n1 / max(n0 + n1, 1))


def score_toxicity(docs: DataFrame, index: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples
    as strings.

    NULL texts and those without any word get the share of label 1 among all examples.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(index)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for batch in slices(batches):
            numbers, counts, upto = _counted(*utf8(batch.column("text")), index.table)
            found = [index.score(numbers[a:b], counts[a:b]) for a, b in zip(upto, upto[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.string()))],
                ["id", "score", "evidence"],
            )

    return source.mapInArrow(scored, with_id(source.schema["id"].dataType, "score double, evidence array<string>"))


def held_out(doc_id: Column) -> Column:
    """One id in five, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_from_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Neighbours:
    """An index of the documents labelled in the ``labels`` table, without those held out.

    Of many labels, about ``SAMPLE_ROWS`` are chosen by a hash of their id before the join, which
    bounds the side that is broadcast.
    """
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    labels = labels.where(F.col("label").isNotNull() & ~held_out(F.col("id")))
    share = min(1.0, SAMPLE_ROWS / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(labels), "id")
    return fit(materialize(rows), "label", "id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, data_dir, "documents")
    found = score_toxicity(docs, learn_from_labels(spark, docs, data_dir))
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
