"""Exact Jaccard joins of documents by word n-grams, through groups of similar documents.

Two documents link when the shares of their n-gram sets reach a threshold. Links are found without
comparing all pairs, and none is lost:

1. Documents with equal sets become one entry.
2. An entry can only link if enough of its n-grams occur in others. That is tested on its n-grams
   with the smallest hashes, and drops most of a corpus before any text is shuffled.
3. Each remaining entry is matched by a few of its rarest n-grams, so many that two linked entries
   share one. Every n-gram's entries are first compared with one leader, which joins most
   near-copies into groups.
4. The groups' rarest n-grams form a matrix of tokens by groups. Through it an entry meets the groups
   that can hold a partner. Each such group's union of n-grams is stored, and what an entry shares
   with the union bounds what it shares with any member. Only the members of groups whose bound
   reaches the threshold are opened and compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.joins import packed, spread_join, unpacked
from starforge.llm.texts import LOWER_VALUES, NOT_SPACE, gather, mix, slices, utf8, windows, word_hashes, words
from starforge.operators.components import connected_components
from starforge.operators.keys import materialize
from starforge.session import scratch_dir
from starforge.sources.tables import read_table

WORDS = 5
PERCENT = 80
BUCKET_KEYS = 1 << 20
GROUP_SETS = 256  # about as many sets share a token union at most; larger groups have several
FILTER_BITS = 1 << 28  # 32 MB at most are broadcast, whatever the number of documents


def ngram_sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct n-grams of all texts of a batch, their offsets, and an id of each set.

    A text of fewer words is one n-gram; a text without words has none. A to Z count as a to z.
    """
    data, offsets = utf8(batch.column("text"))
    starts, ends, upto = words(data, offsets, NOT_SPACE)
    hashes = word_hashes(data, starts, ends, LOWER_VALUES)
    sets = [np.unique(windows(hashes[a:b], min(n, b - a))) if b > a else hashes[:0] for a, b in zip(upto, upto[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    names = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64) + mix(sizes.astype(np.uint64))
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)]), names


def tested(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's n-grams are tested for occurring elsewhere."""
    spare = sizes - -(-percent * sizes // 100)
    return np.minimum(sizes, spare + 1 + sizes // 8)


def _entries(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``row`` (a hash of id and text), ``size`` and ``set`` (the id of its n-gram set) of every document."""
    kind = docs.schema["id"].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, offsets, names = ngram_sets(batch, n)
            columns = [batch.column("id"), batch.column("row"), pa.array(np.diff(offsets)), pa.array(names.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "size", "set"])

    return materialize(docs.mapInArrow(described, f"id {kind}, row long, size long, set long"))


def _may_link(docs: DataFrame, entries: DataFrame, n: int, percent: int) -> DataFrame:
    """The sets of which enough tested n-grams also occur in another set.

    N-grams are exchanged as packed arrays, one per slice of text and bucket of hashes, in which a
    set occurs once. A frequent n-gram so adds to its bucket at most once per distinct set.
    """
    buckets = int((entries.agg(F.sum("size")).first()[0] or 0) // (BUCKET_KEYS * 4)) + 1

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, offsets, names = ngram_sets(batch, n)
            _, once = np.unique(names, return_index=True)
            sizes = np.diff(offsets)
            count = np.zeros_like(sizes)
            count[once] = tested(sizes[once], percent)
            tokens, owners = gather(tokens, offsets[:-1], count), np.repeat(names, count)
            yield from packed(mix(tokens) % np.uint64(buckets), buckets, {"tokens": tokens, "owners": owners}).to_batches()

    def shared(group: pa.Table) -> pa.Table:
        tokens, owners, counts = _occurrences(unpacked(group, "tokens", np.uint64), unpacked(group, "owners", np.uint64))
        found, hits = np.unique(owners[counts > 1], return_counts=True)
        return packed(found % np.uint64(buckets), buckets, {"owners": found, "hits": hits})

    def summed(group: pa.Table) -> pa.Table:
        found, which = np.unique(unpacked(group, "owners", np.uint64), return_inverse=True)
        hits = np.bincount(which, unpacked(group, "hits", np.int64)).astype(np.int64)
        return pa.table({"set": found.view(np.int64), "hits": hits})

    told = docs.mapInArrow(sent, "bucket int, tokens binary, owners binary").groupBy("bucket").applyInArrow(shared, "bucket int, owners binary, hits binary")
    hits = told.groupBy("bucket").applyInArrow(summed, "set long, hits long")
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100)
    looked = F.least("size", spare + 1 + F.floor(F.col("size") / 8))
    least = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    sets = entries.where("size > 0").groupBy("set", "size").agg(least.alias("least")).select("set", "size", F.col("least.id").alias("first"), "least.row")
    return sets.join(hits, "set").where(looked - F.col("hits") <= spare).drop("hits")


def _occurrences(tokens: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of token and owner, and how many owners each pair's token has."""
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    fresh = np.concatenate([[True], (np.diff(tokens) != 0) | (np.diff(owners) != 0)])[: len(tokens)]
    tokens, owners = tokens[fresh], owners[fresh]
    _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    return tokens, owners, counts[which]


def _rows_in(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents whose ``row`` is among those of ``sets``, and few others.

    A bitmap of hashed rows is broadcast. Its size is fixed; a fuller one only lets more rows pass.
    """
    slot = F.pmod("row", F.lit(FILTER_BITS))
    page, bit = F.shiftright(slot, 15), slot.bitwiseAND(F.lit((1 << 15) - 1))
    pages = sets.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = docs.withColumn("page", page).join(F.broadcast(pages), "page")
    return met.where(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select(*docs.columns)


def _with_tokens(docs: DataFrame, sets: DataFrame, n: int, name: str) -> DataFrame:
    """``set``, ``size``, ``first`` and ``tokens`` of the given sets, read from their first document.

    The table ``name`` is bucketed by set, so comparing pairs later moves the pairs and not the tokens.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, offsets, names = ngram_sets(batch, n)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), lists], ["set", "tokens"])

    # The lists are moved, not the texts; a few are of sets not asked for.
    found = _rows_in(docs, sets).select("text").mapInArrow(listed, "set long, tokens array<long>")
    found = found.repartition(buckets, "set").dropDuplicates(["set"]).join(sets.select("set", "size", "first"), "set")
    writer = found.write.bucketBy(buckets, "set").sortBy("set")
    writer.option("path", scratch_dir(spark, "ngram-sets")).saveAsTable(name)
    return spark.table(name)


def _early_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest n-grams that occur in other sets too, with their place in its order.

    All n-grams are ordered by the number of sets they are in, then by value. ``at`` is an n-gram's
    place in the set, and ``indexed`` marks those by which a larger set finds this one. Sets that
    share too few n-grams with all others together have none.
    """
    buckets = int((sets.agg(F.sum("size")).first()[0] or 0) // BUCKET_KEYS) + 1

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tokens, sizes = part.column("tokens").flatten().to_numpy().view(np.uint64), part.column("size").to_numpy()
                owners = part.column("set").to_numpy().view(np.uint64)
                columns = {"tokens": tokens, "owners": np.repeat(owners, sizes), "sizes": np.repeat(sizes, sizes)}
                yield from packed(mix(tokens) % np.uint64(buckets), buckets, columns).to_batches()

    def counted(group: pa.Table) -> pa.Table:
        tokens, owners, sizes = unpacked(group, "tokens", np.uint64), unpacked(group, "owners", np.uint64), unpacked(group, "sizes", np.int64)
        _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = counts[which]
        more = counts > 1
        order = np.argsort(owners[more], kind="stable")
        columns = {"tokens": tokens, "owners": owners, "sizes": sizes, "counts": counts}
        columns = {name: x[more][order] for name, x in columns.items()}
        return packed(columns["owners"] % np.uint64(buckets), buckets, columns)

    def early(group: pa.Table) -> pa.Table:
        tokens, owners = unpacked(group, "tokens", np.uint64), unpacked(group, "owners", np.uint64)
        sizes, counts = unpacked(group, "sizes", np.int64), unpacked(group, "counts", np.int64)
        order = np.lexsort((tokens, counts, owners))
        tokens, owners, sizes = tokens[order], owners[order], sizes[order]
        _, first, which, shared = np.unique(owners, return_index=True, return_inverse=True, return_counts=True)
        at = sizes - shared[which] + np.arange(len(owners)) - first[which]
        keep = at <= sizes - -(-percent * sizes // 100)
        indexed = at <= sizes - -(-2 * percent * sizes // (100 + percent))
        columns = {"set": owners.view(np.int64), "size": sizes, "token": tokens.view(np.int64), "at": at, "indexed": indexed}
        return pa.table({name: x[keep] for name, x in columns.items()})

    fields = "bucket int, tokens binary, owners binary, sizes binary"
    told = sets.select("set", "size", "tokens").mapInArrow(sent, fields).groupBy("bucket").applyInArrow(counted, f"{fields}, counts binary")
    found = told.groupBy("bucket").applyInArrow(early, "set long, size long, token long, at long, indexed boolean")
    return materialize(found.join(sets.select("set", "first"), "set"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``src``, ``dst`` of sets whose n-grams reach the threshold."""
    one = sets.select(F.col("set").alias("src"), F.col("tokens").alias("a"))
    other = sets.select(F.col("set").alias("dst"), F.col("tokens").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - both
    # Merge joins keep the token tables where they are.
    found = pairs.join(one.hint("merge"), "src").join(other.hint("merge"), "dst")
    return materialize(found.where(both * 100 >= union * percent).select("src", "dst"))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes allow a link."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _token_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``set``, ``component`` and ``group`` of every set: linked sets, about ``GROUP_SETS`` a group at most."""
    linked = connected_components(sets.select(F.col("set").alias("node")), links).withColumnRenamed("node", "set")
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    part = F.pmod(F.xxhash64("set"), F.ceil(F.col("members") / GROUP_SETS))
    found = spread_join(linked, sizes, "component", "members")
    return materialize(found.select("set", "component", F.xxhash64("component", part).alias("group")))


def _needed(a: Column, b: Column, percent: int) -> Column:
    """How many n-grams two sets of these sizes must share to link."""
    return F.ceil((a + b) * percent / (100 + percent))


def _open_groups(sets: DataFrame, early: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``src``, ``dst`` of sets in different components that may link: each set with the smaller ones of groups it can reach."""
    early = early.join(groups, "set")
    matrix = early.where("indexed").groupBy("token", "group", "component").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("at")).alias("reach")
    )
    queries = early.select("token", *[F.col(c).alias("q_" + c) for c in ("set", "size", "at", "component")])
    # No partner is smaller than this.
    smallest = F.greatest("least", F.ceil(F.col("q_size") * percent / 100))
    needed = _needed(smallest, F.col("q_size"), percent)
    met = matrix.join(queries, "token").where(
        (F.col("component") != F.col("q_component"))
        & (F.col("least") <= F.col("q_size"))
        & (F.col("most") >= smallest)
        & (F.least("reach", F.col("q_size") - F.col("q_at")) >= needed)
    )
    met = materialize(met.groupBy("q_set", "q_size", "group").agg(F.min(needed).alias("needed")))

    members = groups.join(met.select("group").distinct(), "group", "left_semi")
    tokens = sets.select("set", "tokens").join(members, "set").select("group", F.explode("tokens").alias("token"))
    unions = tokens.groupBy("group").agg(F.collect_set("token").alias("union"))
    asked = met.join(sets.select(F.col("set").alias("q_set"), "tokens").hint("merge"), "q_set").join(unions, "group")
    reached = asked.where(F.size(F.array_intersect("tokens", "union")) >= F.col("needed")).select("q_set", "q_size", "group")

    opened = reached.join(members.join(sets.select("set", "size"), "set"), "group")
    smaller = (F.struct("size", "set") < F.struct("q_size", "q_set")) & _close(F.col("size"), F.col("q_size"), percent)
    return opened.where(smaller).select(F.col("set").alias("src"), F.col("q_set").alias("dst"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between sets to join all that are connected by any."""
    early = _early_tokens(sets, percent)
    leaders = early.groupBy("token").agg(F.min(F.struct("first", "set", "size")).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = spread_join(early, leaders, "token", "n").where((F.col("set") != F.col("leader.set")) & _close(F.col("size"), F.col("leader.size"), percent))
    links = _linked(stars.select(F.col("leader.set").alias("src"), F.col("set").alias("dst")).distinct(), sets, percent)
    opened = _open_groups(sets, early, _token_groups(sets, links), percent)
    return links.unionByName(_linked(opened, sets, percent))


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (number of distinct n-grams) and ``component`` of every document.

    Documents link when 100 * shared n-grams >= percent * all n-grams of both. A component is the
    smallest id that links lead to, the document's own included. Texts that are NULL or have no
    word link with nothing. A NULL id takes part in links but is nobody's component unless all ids
    there are NULL.
    """
    spark, name = docs.sparkSession, f"ngram_sets_{uuid.uuid4().hex}"
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    entries = _entries(docs, n)
    sets = _with_tokens(docs, materialize(_may_link(docs, entries, n, percent)), n, name)
    groups = connected_components(sets.select(F.col("set").alias("node")), _links(sets, percent)).withColumnRenamed("node", "set")
    firsts = groups.join(sets.select("set", "first"), "set")
    firsts = firsts.join(firsts.groupBy("component").agg(F.min("first").alias("least")), "component").select("set", "least")
    firsts = materialize(firsts)
    spark.sql(f"DROP TABLE {name}")
    every = entries.where("size > 0").groupBy("set").agg(F.min("id").alias("own"), F.count(F.lit(1)).alias("copies"))
    every = every.join(firsts, "set", "left").select("set", F.coalesce("least", "own").alias("component"), "copies")
    found = spread_join(entries.drop("row"), every, "set", "copies")
    return found.select("id", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), n=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
