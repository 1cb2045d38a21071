"""Licence scan by ordered signature rules, in built-in functions only.

A text that holds none of a few gate words is done at once. For the others, the rules of which a
keyword occurs are matched, each giving the places it found. Gate words and keywords are looked up in
a lower-case copy whose runs of white space are single blanks, so a line break hides none. Where one place lies inside another only the
outer one counts, and of two rules for the same place the one with the lower priority number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.licence_rules import GATES, rules
from starforge.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The places of all rules in a text. A rule's places follow from the pieces between its matches (`0`)
# and the matches (`1`). Sizes are negative so that, of places with one start, the longest sorts first.
PLACES = r"""
flatten(transform(
  filter(gate.rules, r -> exists(r.keywords, k -> contains(gate.lowered, k))),
  r -> aggregate(
    arrays_zip(split(text, r.pattern, -1), regexp_extract_all(text, r.pattern, 0)),
    named_struct('at', 0, 'found', CAST(array() AS array<struct<start:int,size:int,priority:int,label:string,weight:double>>)),
    (a, x) -> named_struct(
      'at', a.at + length(x.`0`) + coalesce(length(x.`1`), 0),
      'found', IF(x.`1` IS NULL, a.found, concat(a.found, array(named_struct(
        'start', a.at + length(x.`0`), 'size', -length(x.`1`), 'priority', r.priority, 'label', r.label, 'weight', r.weight))))),
    a -> a.found)))
"""

# Places in order of start, longest first: one that ends no later than an earlier one lies inside it.
OUTERMOST = """
aggregate(
  array_sort(places),
  named_struct('until', -1, 'labels', CAST(array() AS array<string>), 'weight', CAST(0 AS double)),
  (a, p) -> IF(p.start - p.size <= a.until, a, named_struct(
    'until', p.start - p.size, 'labels', array_union(a.labels, array(p.label)), 'weight', greatest(a.weight, p.weight))))
"""


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text, and the places of the phrases in ``PHRASES``.

    Columns: ``id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (where the first and last of them begin; NULL without any), ``base_labels``, ``labels`` (with
    those of the rules) and ``score``, the weight of the strongest evidence. Label lists are
    sorted, distinct and joined by commas. Phrases are sequences of words, whatever stands between
    the words; rules match the text itself. A NULL text counts as empty.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in rule._asdict().items()]) for rule in rules()])
    # As a lambda's argument, the lower-case text is made once for all gate words. It is NULL without any.
    lowered = F.regexp_replace(F.lower("text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    gated = F.get(F.filter(F.array(lowered), lambda low: reduce(or_, [low.contains(word) for word in GATES])), F.lit(0))
    phrase = "(?i) (?:" + "|".join(PHRASES) + ")(?= )"
    counted = source.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn("lowered", gated)
    counted = counted.select("id", "text", "lowered", F.size("words").cast("long").alias("n_words"), F.when(F.col("lowered").isNotNull(), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))).alias("line"))
    plain = counted.withColumn("gaps", F.split("line", phrase, -1)).withColumn("hits", F.regexp_extract_all("line", F.lit(phrase), F.lit(0)))

    def blanks(text):
        return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")

    n_base = F.coalesce(F.size("hits"), F.lit(0))
    named = F.transform("hits", lambda hit: F.create_map(*[F.lit(x) for k, v in PHRASES.items() for x in (f" {k}", v)])[F.lower(hit)])
    based = plain.select(
        "id", "text", "n_words", (n_base > 0).alias("any"), n_base.cast("long").alias("n_base"),
        F.when(n_base > 0, blanks(F.element_at("gaps", 1))).alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - blanks(F.element_at("gaps", -1)) + 1 - blanks(F.element_at("hits", -1))).alias("last_word"),
        F.coalesce(F.array_distinct(named), F.array().cast("array<string>")).alias("base"),
        F.when(F.col("lowered").isNotNull(), F.struct("lowered", table.alias("rules"))).alias("gate"),
    )
    found = based.withColumn("places", F.when(F.col("gate").isNotNull(), F.expr(PLACES))).withColumn("found", F.expr(OUTERMOST))
    every = F.array_union("base", F.coalesce("found.labels", F.array().cast("array<string>")))
    return found.select(
        "id", "n_words", "n_base", "first_word", "last_word", F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.greatest(F.coalesce("found.weight", F.lit(0.0)), F.when(F.col("any"), 0.6).otherwise(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return scan_licences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
