"""What becomes of adverts: how long they stay open, and who still applies once they are closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, epoch_to_timestamp
from starforge.operators.sequence import with_earlier
from starforge.plans.histories import CLOSED_STATUSES, advert_lifetimes
from starforge.sources.tables import read_postings


def applications_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts that still drew applications after they closed, with the first and last such application.

    An application is late if the advert's last delivery before it showed a closed status. Deliveries
    and applications are put into one order per advert, in which each application finds the delivery
    before it; no application is compared with all deliveries of its advert.
    """
    postings = read_postings(spark, data_dir).where(F.col("adverts.id").isNotNull())
    deliveries = postings.select(
        F.col("adverts.id").alias("advert_id"), F.col("file_modified").alias("at"), F.lit(False).alias("applied"),
        "source_file", "record_no", F.col("adverts.status").alias("status"),
    )
    applications = (
        postings.select(F.col("adverts.id").alias("advert_id"), F.explode("applicants").alias("a"))
        .where(F.col("a").isNotNull() & date_key("a.applicationDate").isNotNull())
        .select("advert_id", "a.firstName", "a.lastName", "a.applicationDate")
        .distinct()
        .select("advert_id", epoch_to_timestamp("applicationDate").alias("at"), F.lit(True).alias("applied"))
    )
    events = deliveries.unionByName(applications, allowMissingColumns=True)
    # A delivery at the very second of an application comes first and counts.
    order = ["at", "applied", "source_file", "record_no"]
    known = with_earlier(events, ["advert_id"], order, ["status"], prefix="known_", among=~F.col("applied")).where("applied")
    late = F.col("known_status").isin(CLOSED_STATUSES)
    return known.groupBy("advert_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(late).alias("late_applications"),
        F.min(F.when(late, F.col("at"))).alias("first_late"),
        F.max(F.when(late, F.col("at"))).alias("last_late"),
    ).where("late_applications > 0")


def advert_survival_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sector's adverts still open after a number of days (the Kaplan-Meier estimate).

    An advert not seen closed counts as open up to its last delivery and leaves the estimate there.
    The windows run over counts per sector and day, not over adverts.
    """
    adverts = advert_lifetimes(read_postings(spark, data_dir)).where(F.col("published").isNotNull())
    watched = F.coalesce("days_open", F.datediff(F.to_date("last_seen"), F.col("published")))
    ends = adverts.select("sector", watched.alias("days"), "closed_seen").where("days >= 0").groupBy("sector", "days").agg(
        F.count(F.lit(1)).alias("adverts"), F.count("closed_seen").alias("closed")
    )
    from_here = Window.partitionBy("sector").orderBy(F.desc("days"))
    up_to_here = Window.partitionBy("sector").orderBy("days")
    closings = ends.withColumn("at_risk", F.sum("adverts").over(from_here)).where("closed > 0")
    return closings.select(
        "sector", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(up_to_here).alias("survival")
    )
