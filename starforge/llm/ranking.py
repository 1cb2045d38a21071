"""Ranked lexical search by the Best Position Algorithm.

Tasks turn their documents into shards of impact lists: for every search term, the documents that
hold it, by falling contribution to a score. A search reads its terms' lists from the top. For each
document met it looks up the other lists directly, and marks the places it has seen in all of them.
No unseen document can score more than the first unseen places of the lists together, a bound that
is tighter than the places last read. A search stops when its k-th score is above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.joins import with_id
from starforge.llm.lookup import KeyTable
from starforge.llm.texts import ALPHANUMERIC, LOWER_VALUES, gather, slices, utf8, word_hashes, words
from starforge.sources.tables import read_table

TOP = 10
LENGTH_PERCENT = 75
PART_CHARS = 4_000_000
SHARD_POSTINGS = 1 << 20


class Searches:
    """The terms of all items of one part of the benchmark, numbered, with their repeats."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8(texts)
        starts, ends, upto = words(data, offsets, ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(word_hashes(data, starts, ends, LOWER_VALUES), return_inverse=True)
        self.terms = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(upto, upto[1:])]


class ImpactLists:
    """A shard's lists, ordered by impact, with direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int):
        order = np.lexsort((doc, -impact, term))
        term, self.doc, self.impact, self.docs = term[order], doc[order], impact[order], docs
        self.upto = np.searchsorted(term, np.arange(terms + 1))
        keys = term * docs + self.doc
        self.place = np.argsort(keys, kind="stable")
        self.keys = keys[self.place]
        self.seen = np.zeros(len(keys) + 1, bool)
        self.met = np.zeros(docs, bool)

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents by score, then number, and their scores; none below ``least`` or at 0."""
        filled = self.upto[terms + 1] > self.upto[terms]
        terms, repeats = terms[filled], repeats[filled]
        first, end = self.upto[terms], self.upto[terms + 1]
        unseen = first.copy()
        docs, scores, marked = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        at, step = 0, top
        while len(terms):
            read = gather(self.doc, np.minimum(first + at, end), np.clip(end - first - at, 0, step))
            new = np.unique(read[~self.met[read]])
            self.met[new] = True
            keys = (terms[:, None] * self.docs + new).reshape(-1)
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[found] == keys
            places = self.place[found]
            gained = np.where(hit, self.impact[places], 0).reshape(len(terms), -1)
            self.seen[places[hit]] = True
            marked.append((new, places[hit]))
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, repeats @ gained])
            order = np.lexsort((docs, -scores))[:top]
            kept = order[scores[order] >= max(least, 1)]
            # Documents that fall out of the best stay marked as met, so they never return.
            docs, scores = docs[kept], scores[kept]
            for k in range(len(terms)):
                rest = self.seen[unseen[k] : end[k]]
                unseen[k] += len(rest) if rest.all() else int(rest.argmin())
            bound = int(repeats @ np.where(unseen < end, self.impact[np.minimum(unseen, len(self.impact) - 1)], 0))
            if bound < (scores[-1] if len(scores) == top else max(least, 1)):
                break
            at, step = at + step, step * 2
        for new, places in marked:
            self.met[new] = self.seen[places] = False
        return docs, scores


def _postings(batch: pa.RecordBatch, table: KeyTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; and for each text and search term in it: text, term, occurrences."""
    data, offsets = utf8(batch.column("text"))
    starts, ends, upto = words(data, offsets, ALPHANUMERIC)
    numbers = table.find(word_hashes(data, starts, ends, LOWER_VALUES)).astype(np.int64)
    text = np.repeat(np.arange(batch.num_rows), np.diff(upto))
    pairs, counts = np.unique(text[numbers >= 0] << 32 | numbers[numbers >= 0], return_counts=True)
    return np.diff(upto), pairs >> 32, pairs & 0xFFFFFFFF, counts


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms with repeats, and the documents that hold each search term."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sums = KeyTable(shipped.value), np.zeros(len(shipped.value) + 2, np.int64)
        for batch in slices(batches):
            sizes, _, term, _ = _postings(batch, table)
            sums[:-2] += np.bincount(term, minlength=len(sums) - 2)
            sums[-2:] += [np.count_nonzero(sizes), sizes.sum()]
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["term", "n"])

    sums = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row.term] = row.n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _shards(batches: Iterator[pa.RecordBatch], table: KeyTable) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents' ids in order, their sizes, and postings (document, term, occurrences), a shard at a time."""
    parts, docs, postings = [], 0, 0

    def shard():
        ids = pa.chunked_array([p[0] for p in parts]).combine_chunks()
        order = pc.sort_indices(ids).to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        sizes, doc, term, counts = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3, 4))
        return ids.take(pa.array(order)), sizes[order], number[doc], term, counts

    for batch in slices(batches):
        sizes, text, term, counts = _postings(batch, table)
        parts.append((batch.column("id"), sizes, text + docs, term, counts))
        docs, postings = docs + batch.num_rows, postings + len(term)
        if postings >= SHARD_POSTINGS:
            yield shard()
            parts, docs, postings = [], 0, 0
    if parts:
        yield shard()


def _search(docs: DataFrame, items: pa.Table, schema: StructType, top: int) -> DataFrame:
    """``item``, ``id`` and ``score`` of the best documents of every shard for every item."""
    searches = Searches(items.column("text"))
    n_docs, n_terms, held = _statistics(docs, searches.vocabulary)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    shipped = docs.sparkSession.sparkContext.broadcast((items.column("item").combine_chunks(), searches, weight))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, searches, weight = shipped.value
        scores = [np.zeros(0, np.int64)] * len(names)
        for ids, sizes, doc, term, counts in _shards(batches, KeyTable(searches.vocabulary)):
            # Python's integers hold products beyond 64 bits.
            lengths = (sizes.astype(object) * (LENGTH_PERCENT * n_docs) // max(n_terms, 1)).astype(np.int64) + 100 - LENGTH_PERCENT
            impact = weight[term] * (10**9 * counts // (1000 * counts + 8 * lengths[doc]))
            lists = ImpactLists(term, doc, impact, len(weight), len(ids))
            for k, (terms, repeats) in enumerate(searches.terms):
                # What the task has found so far is a bar for its later shards.
                least = int(scores[k][-1]) if len(scores[k]) == top else 0
                found, gained = lists.best(terms, repeats, top, least)
                if len(found):
                    scores[k] = -np.sort(-np.concatenate([scores[k], gained]))[:top]
                    item = names.take(pa.array(np.full(len(found), k)))
                    yield pa.RecordBatch.from_arrays([item, ids.take(pa.array(found)), pa.array(gained)], ["item", "id", "score"])

    return docs.mapInArrow(best, schema)


def _top(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents for every item: ``item``, ``rank`` (from 1), ``id`` and ``score``.

    Terms are runs of letters, digits and all characters beyond ASCII, case of A to Z ignored. A
    document's score sums, over the item's terms, the term's rarity times its damped frequency; long
    documents are damped more. Documents that score 0 are left out; equal scores go by id, NULL last.
    NULL texts have no terms. Items that repeat an id and its text count once, and items that share an
    id but not the text are searched as one text.

    Items are shipped to the tasks in parts of about ``PART_CHARS`` characters, each searched in all
    documents, so there may be any number of them.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    queries = queries.groupBy("item").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    parts = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    schema = StructType([queries.schema["item"], *with_id(source.schema["id"].dataType, "score long").fields])
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        table = queries.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        if table.num_rows:
            found = found.unionByName(_search(source, table, schema, top))
    # Two steps, so that no task gets an item's candidates from the whole corpus.
    first = _top(found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))), top, "item", "part")
    return _top(first.drop("part", "rank"), top, "item").select("item", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best."""
    found = rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
