"""Spellings of the same text: an edit-distance join that compares only texts with a piece in common.

A text cut into ``edits + 1`` pieces keeps at least one of them after ``edits`` changed, added or
missing letters. So every pair within that distance shares a piece, at nearly the same place, and
an equi-join on pieces finds all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(length: Column, piece: int, pieces: int) -> Column:
    """Where a piece of a text of that length begins, from 0."""
    return F.floor(length * piece / pieces).cast("int")


def _pieces(texts: DataFrame, edits: int) -> DataFrame:
    length = F.char_length("text")
    cuts = [(_cut(length, k, edits + 1), _cut(length, k + 1, edits + 1)) for k in range(edits + 1)]
    listed = [F.struct(length.alias("length"), F.lit(k).alias("at"), F.substring("text", a + 1, b - a).alias("piece")) for k, (a, b) in enumerate(cuts)]
    return texts.select("text", F.explode(F.array(*listed)).alias("key")).where("key.piece != ''").select("text", "key.*")


def _places(texts: DataFrame, edits: int) -> DataFrame:
    """All parts of the texts that can equal a piece of a text within ``edits``, with that piece's key."""
    lengths = F.explode(F.sequence(F.greatest(F.char_length("text") - edits, F.lit(1)), F.char_length("text") + edits))
    rows = texts.select("text", lengths.alias("length")).withColumn("at", F.explode(F.array(*[F.lit(k) for k in range(edits + 1)])))
    start, end = _cut(F.col("length"), F.col("at"), edits + 1), _cut(F.col("length"), F.col("at") + 1, edits + 1)
    # Letters missing or added before the piece shift it; what shifts must be made up for behind it.
    longer = F.char_length("text") - F.col("length")
    first = F.greatest(start - F.floor((edits - longer) / 2), F.lit(0))
    last = F.least(start + F.floor((edits + longer) / 2), F.char_length("text") - (end - start))
    rows = rows.where((end > start) & (first <= last)).withColumn("begin", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return rows.select("text", "length", "at", F.substring("text", F.col("begin") + 1, end - start).alias("piece")).distinct()


def near_spellings(texts: DataFrame, others: DataFrame, edits: int) -> DataFrame:
    """Pairs of different texts within ``edits``: ``text``, ``other`` and ``distance``.

    ``texts(text)`` and ``others(text)`` hold distinct texts. At most half of a pair's letters differ.
    """
    found = _places(texts, edits).join(_pieces(others, edits).withColumnRenamed("text", "other"), ["length", "at", "piece"])
    pairs = found.select("text", "other").where(F.col("text") != F.col("other")).distinct()
    distance = F.levenshtein("text", "other", edits)
    longest = F.greatest(F.char_length("text"), F.char_length("other"))
    return pairs.withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") * 2 <= longest))
