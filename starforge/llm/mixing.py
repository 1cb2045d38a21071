"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words. Its documents are taken in whole copies as often as all of them
fit, and the rest of the target is a sample. For that, each document draws random odds and divides
them by its inclusion odds; the documents with the smallest quotients are taken until their words
reach the target. Everything is built-in functions.

A source may hold most of a corpus, so it is never sorted. The quotient where its sample ends is
found digit by digit: each round adds up the words per digit and goes on within the digit that
reaches the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.joins import spread_join
from starforge.operators.keys import assign_surrogate_keys, materialize
from starforge.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
DIGIT_BITS, DIGITS = 13, 4


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), " \t\n\x0b\x0c\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source``, ``n`` (rows), ``source_size`` and ``target`` of every source of ``rows``.

    The sources, in code-point order with NULL (an empty key) last, get ``weights`` in turn and share
    the size of all rows by them. A target stops at ``most`` times its source's size, and the others
    share the excess by weight.
    """
    sources = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("source_size"))
    sources = assign_surrogate_keys(sources, [F.col("source") == "", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    level, limited = 0.0, -1
    while True:
        # Every round limits more sources or ends; what they leave raises the level of the others.
        over = F.col("limit") < F.col("weight") * level
        now = sources.agg(
            F.count_if(over).alias("n"), F.sum("source_size").alias("all"), F.sum(F.when(over, F.col("limit")).otherwise(0.0)).alias("held"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if now.n == limited or not now.free:
            break
        level, limited = (now["all"] - now.held) / now.free, now.n
    return sources.select("source", "n", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _sample_ends(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """For every source: the ``end`` below which all ranks are taken, and the words then ``left``."""
    state = sources.select("source", "n", F.lit(0).cast("long").alias("end"), "left")
    for digit in reversed(range(DIGITS)):
        shift = digit * DIGIT_BITS
        near = spread_join(rows.select("source", "size", "rank"), state, "source", "n")
        place = F.shiftright(F.col("rank") - F.col("end"), shift)
        sums = near.where((F.col("rank") >= F.col("end")) & (place < 1 << DIGIT_BITS)).groupBy("source", place.alias("digit")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("digit"))
        # A source has at most 2 ** DIGIT_BITS rows here, however many documents it holds.
        reached = sums.join(state, "source").withColumn("upto", upto).where(F.col("upto") >= F.col("left"))
        reached = reached.groupBy("source").agg(F.min(F.struct("digit", "upto", "size")).alias("at"))
        end = F.col("end") + F.shiftleft(F.coalesce("at.digit", F.lit((1 << DIGIT_BITS) - 1)), shift)
        left = F.col("left") - F.coalesce(F.col("at.upto") - F.col("at.size"), F.lit(0))
        state = materialize(state.join(reached, "source", "left").select("source", "n", end.alias("end"), left.alias("left")))
    return state


def _fillers(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """For every source its ``end``, and the rows beyond it that fill the words ``left`` best.

    Of each size class of open documents, four to every doubling, the first in rank may be added. They
    are tried from the largest down while they fit; a last one may go over if that comes closer.
    """
    beyond = spread_join(rows, ends, "source", "n").where((F.col("rank") >= F.col("end")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
    firsts = beyond.groupBy("source", F.floor(4 * F.log2("size")).alias("class")).agg(F.min(F.struct("rank", "id", "row", "size")).alias("first"))
    tried = firsts.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("first.size", "first.row")), asc=False).alias("tried"))
    start = F.struct(F.col("left"), F.array().cast("array<bigint>").alias("taken"))

    def add(state: Column, document: Column) -> Column:
        more = F.struct((state["left"] - document["size"]).alias("left"), F.array_append(state["taken"], document["row"]).alias("taken"))
        return F.when(document["size"] <= state["left"], more).otherwise(state)

    filled = ends.join(tried, "source", "left").withColumn("tried", F.coalesce("tried", F.array().cast("array<struct<size:bigint,row:bigint>>")))
    filled = filled.withColumn("filled", F.aggregate("tried", start, add))
    rest = F.filter("tried", lambda d: (d["size"] < 2 * F.col("filled.left")) & ~F.array_contains("filled.taken", d["row"]))
    last = F.array_min(F.transform(rest, lambda d: F.struct(F.abs(d["size"] - F.col("filled.left")).alias("miss"), d["row"].alias("row"))))
    taken = F.when(last.isNull(), F.col("filled.taken")).otherwise(F.array_append("filled.taken", last["row"]))
    return filled.select("source", "end", taken.alias("fillers"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", preference_col: str | None = None, seed: int = 0,
) -> DataFrame:
    """How often each document enters a mix in which every source has its share of words.

    Columns: ``id``, ``size`` (words), ``source_size``, ``target`` (words the mix wants of the source)
    and ``copies`` (0 to ``most``). A document with twice the preference has twice the inclusion odds;
    by default all are equal. A few documents that best fill
    what a sample leaves open are added. A large source so comes within a few words of its target; any
    source misses it by half of its largest document at most.

    Draws depend on the id and ``seed`` only, so reruns agree. NULL is a source of its own. NULL and
    empty texts have no words. Rows that repeat an id are drawn alike.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    preference = F.lit(1.0) if preference_col is None else F.greatest(F.coalesce(F.col(preference_col).cast("double"), F.lit(0.0)), F.lit(1e-9))
    rows = docs.select(F.col(id_col).alias("id"), source.alias("source"), word_count(F.col(text_col)).alias("size"), preference.alias("preference"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    sources = source_targets(rows, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(ratio)).withColumn("share", ratio - F.col("whole"))
    sources = materialize(sources.withColumn("left", F.col("share") * F.col("source_size")))

    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + F.lit(0.5)) / float(1 << 52)
    share = F.least(F.greatest("share", F.lit(1e-9)), F.lit(1 - 1e-9))
    quotient = F.log(drawn / (1 - drawn)) - F.log(share / (1 - share)) - F.log("preference")
    # Logarithms of quotients lie within 128 of each other; they are ranked on a scale of 52 bits.
    bits = DIGIT_BITS * DIGITS
    rank = F.least(F.greatest(F.floor((quotient + 64) * float(1 << bits - 7)), F.lit(0)), F.lit((1 << bits) - 1))
    ranked = spread_join(rows, sources.select("source", "n", "share"), "source", "n").withColumn("rank", rank.cast("long"))
    ranked = materialize(ranked.select("id", "row", "source", "size", "rank"))

    ends = _sample_ends(ranked, sources)
    known = sources.select("source", "n", "source_size", "target", "whole").join(_fillers(ranked, ends), "source")
    sampled = (F.col("rank") < F.col("end")) | F.array_contains("fillers", F.col("row"))
    found = spread_join(ranked, known, "source", "n")
    return found.select("id", "size", "source_size", "target", (F.col("whole") + sampled.cast("int")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    found = mix_sources(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
