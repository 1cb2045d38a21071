"""Approximate dashboards in bounded memory: distinct applicants and heavy-hitter cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_postings

# HLL sketch size: 2^14 buckets, about 0.8% standard error, exact while a sketch is in list mode.
HLL_LG_K = 14
TRACKED_ITEMS = 10_000


def approx_distinct_applicants_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct applicant names per company (HLL sketch) and exact element counts."""
    postings = read_postings(spark, data_dir).where(F.col("company").isNotNull())
    elements = (
        postings.select("company", F.explode("applicants").alias("a"))
        .where(F.col("a").isNotNull() & (F.col("a.firstName").isNotNull() | F.col("a.lastName").isNotNull()))
        .select("company", F.to_json(F.struct(F.col("a.firstName"), F.col("a.lastName"))).alias("name"))
    )
    agg = elements.groupBy("company").agg(
        F.hll_sketch_agg("name", HLL_LG_K).alias("sketch"), F.count(F.lit(1)).cast("long").alias("records")
    )
    return agg.select("company", F.hll_sketch_estimate("sketch").cast("double").alias("applicants_est"), "records")


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities drawing at least 1% of all applications, with counts, from one mergeable sketch.

    The sketch tracks up to ``TRACKED_ITEMS`` cities, which keeps each count within about 0.05% of
    all applications. Reporting cities estimated at 0.75% or more then includes every city at 1% or
    more and none below 0.5%. At most 133 cities can reach 0.75%.
    """
    postings = read_postings(spark, data_dir)
    events = postings.select("city", F.explode("applicants").alias("a")).where(F.col("a").isNotNull())
    top = events.agg(F.expr(f"approx_top_k(city, 134, {TRACKED_ITEMS})").alias("top"), F.count(F.lit(1)).alias("total"))
    cities = top.select("total", F.inline("top"))
    return cities.where(F.col("count") >= 0.0075 * F.col("total")).select(F.col("item").alias("city"), F.col("count").cast("long").alias("count_est"))
