"""Components of sets that share a minimum number of members.

Comparing all holders of a frequent member would grow with their square. Links are needed only
until everything connected is known to be, so the work goes from cheap to thorough:

1. Every member's holders are counted against one of them, the largest set. A hot set or member so
   joins most of its surroundings at a cost in proportion to the rows.
2. Members whose holders are all in one component can't add anything any more and are dropped.
3. What is left is compared pair by pair across components, but only through members that are early
   in both sets when ordered from rare to frequent. Sets that share ``least`` members share one that
   is not among the ``least - 1`` most frequent of either, so members shared by all never pair sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.components import connected_components
from starforge.operators.keys import assign_surrogate_keys, materialize


def _large_enough(rows: DataFrame, least: int) -> DataFrame:
    """The rows of sets that still have ``least`` members."""
    sets = rows.groupBy("set").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return rows.join(sets.select("set"), "set", "left_semi")


def _early(rows: DataFrame, least: int) -> DataFrame:
    """The rows that are not among the ``least - 1`` most frequent members of their set."""
    place = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("member")))
    # Only the last few rows of a set are kept, before and after the shuffle.
    last = rows.withColumn("place", place).where(F.col("place") <= least).groupBy("set").agg(F.min("member").alias("upto"))
    return rows.join(last, "set").where(F.col("member") <= F.col("upto")).drop("upto")


def _across(rows: DataFrame, least: int) -> DataFrame:
    """Pairs ``src``, ``dst`` of sets in different components that share ``least`` members."""
    early = materialize(_early(rows, least))
    other = early.select("member", F.col("set").alias("dst"), F.col("component").alias("other"))
    pairs = early.join(other, "member").where((F.col("component") < F.col("other"))).select(F.col("set").alias("src"), "dst").distinct()
    held = rows.select("set", "member")
    shared = pairs.join(held.withColumnRenamed("set", "src"), "src").join(held.withColumnRenamed("set", "dst"), ["dst", "member"])
    return shared.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("src", "dst")


def overlap_components(sets: DataFrame, members: DataFrame, least: int) -> DataFrame:
    """``(set, component)`` for every row of ``sets(set)``; a component is named by its least set.

    ``members(set, member)`` lists what the sets hold; repeats count once and NULLs never match. Two
    sets link when they share ``least`` members, and links are transitive.
    """
    rows = members.where(F.col("set").isNotNull() & F.col("member").isNotNull()).select("set", "member").distinct()
    # Members become numbers in the order of their frequency; one that a single set holds links nothing.
    shared = rows.groupBy("member").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    numbers = assign_surrogate_keys(shared, ["holders", "member"], "number")
    rows = materialize(_large_enough(rows.join(numbers, "member").select("set", F.col("number").alias("member")), least))

    sizes = rows.groupBy("set").agg(F.count(F.lit(1)).alias("size"))
    hubs = rows.join(sizes, "set").groupBy("member").agg(F.min(F.struct(-F.col("size"), "set")).alias("hub")).select("member", F.col("hub.set").alias("hub"))
    stars = rows.join(hubs, "member").where(F.col("set") != F.col("hub")).groupBy(F.col("set").alias("src"), F.col("hub").alias("dst"))
    links = materialize(stars.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("src", "dst"))
    nodes = rows.select(F.col("set").alias("node")).distinct()
    groups = connected_components(nodes, links)

    placed = materialize(rows.join(groups.withColumnRenamed("node", "set"), "set"))
    spread = placed.groupBy("member").agg(F.min("component").alias("first"), F.max("component").alias("last")).where(F.col("first") != F.col("last"))
    open_rows = materialize(_large_enough(placed.join(spread.select("member"), "member", "left_semi"), least))
    groups = connected_components(nodes, links.unionByName(_across(open_rows, least)))
    every = sets.where(F.col("set").isNotNull()).select("set").distinct().join(groups.withColumnRenamed("node", "set"), "set", "left")
    return every.select("set", F.coalesce("component", "set").alias("component"))
