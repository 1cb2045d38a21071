"""Application figures for readers outside the company: no published number covers only a few people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import materialize
from starforge.plans.applications import age_band, deduplicate_applications
from starforge.sources.tables import read_postings

# From the finest grouping to the coarsest.
LEVELS = (("month", "sector", "city", "age_band"), ("month", "sector", "age_band"), ("month", "sector"), ("month",))
PERSON = ("first_name", "last_name")


def publish_groups(applications: DataFrame, min_people: int = 5) -> DataFrame:
    """Publish each application in the finest group that covers at least ``min_people`` people.

    What a level leaves in groups that are too small goes on to the next, coarser level; what the last
    level leaves is withheld. NULLs form groups of their own.
    """
    left = applications.withColumn("applications", F.lit(1).cast("long"))
    published = []
    for level, columns in enumerate(LEVELS, start=1):
        people = materialize(left.groupBy(*columns, *PERSON).agg(F.sum("applications").alias("applications")))
        groups = materialize(people.groupBy(*columns).agg(F.count(F.lit(1)).alias("people"), F.sum("applications").alias("applications")))
        values = [F.col(c) if c in columns else F.lit(None).cast(applications.schema[c].dataType).alias(c) for c in LEVELS[0]]
        published.append(groups.where(F.col("people") >= min_people).select(F.lit(level).alias("level"), *values, "people", "applications"))
        small = groups.where(F.col("people") < min_people).select(*[F.col(c).alias(f"small_{c}") for c in columns])
        left = people.join(small, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in columns]), "left_semi")
    return reduce(DataFrame.unionByName, published)


def publish_anonymous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and people by month, sector, city and age band, coarsened until five people share a row."""
    applications = deduplicate_applications(read_postings(spark, data_dir))
    return publish_groups(
        applications.select(F.trunc("application_day", "month").alias("month"), "sector", "city", age_band("age").alias("age_band"), *PERSON)
    )
