"""Current-state snapshots and histories over repeated deliveries of the same postings.

Record order is file modification time, then file path, then record number. Snapshots are
one associative aggregation (see :mod:`starforge.operators.snapshots`); histories that compare a
record with the one before it use the sorted pass of :mod:`starforge.operators.sequence` instead of
per-key windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import epoch_to_date, epoch_to_timestamp, plausible_seconds
from starforge.operators.flatten import applicant_count
from starforge.operators.sequence import differs, with_earlier
from starforge.operators.snapshots import RECORD_ORDER, VERSION, latest_state, merge_latest, unpack
from starforge.sources.tables import read_postings

CLOSED_STATUSES = ["Inactive", "Deleted", "Expired"]

ADVERT_VALUES = ["posting_id", "company", "city", "status", "active_days"]
POSTING_VALUES = ["title", "company", "sector", "city", "status", "applicant_count", "source_file", "file_modified"]


def _advert_records(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("adverts.id").isNotNull()).select(
        *RECORD_ORDER,
        F.col("adverts.id").alias("advert_id"),
        F.col("id").alias("posting_id"),
        "company",
        "city",
        F.col("adverts.status").alias("status"),
        F.col("adverts.activeDays").alias("active_days"),
    )


def current_adverts_state(postings: DataFrame) -> DataFrame:
    """Mergeable state of the current-advert table for a set of deliveries."""
    return latest_state(
        _advert_records(postings),
        ["advert_id"],
        ADVERT_VALUES,
        F.min("file_modified").alias("first_seen"),
        F.max("file_modified").alias("last_seen"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def merge_current_adverts(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert one delivery's state into the current-advert state."""
    return merge_latest(current, update, ["advert_id"], first_seen="min", last_seen="max", deliveries="sum")


def current_adverts_table(state: DataFrame) -> DataFrame:
    return unpack(state, ["advert_id"], ADVERT_VALUES, ["first_seen", "last_seen", "deliveries"]).withColumn(
        "deliveries", F.col("deliveries").cast("long")
    )


def upsert_current_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per advert: latest state, first and last delivery, delivery count."""
    return current_adverts_table(current_adverts_state(read_postings(spark, data_dir)))


def posting_snapshot_state(postings: DataFrame) -> DataFrame:
    """Mergeable state of the latest-posting snapshot."""
    records = postings.where(F.col("id").isNotNull()).select(
        *RECORD_ORDER,
        "id",
        "title",
        "company",
        "sector",
        "city",
        F.col("adverts.status").alias("status"),
        applicant_count().alias("applicant_count"),
    )
    values = ["title", "company", "sector", "city", "status", "applicant_count",
              F.col("source_file").alias("src"), F.col("file_modified").alias("modified")]
    return latest_state(records, ["id"], values)


def merge_posting_snapshot(current: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert one delivery into the latest-posting snapshot."""
    return merge_latest(current, update, ["id"])


def posting_snapshot_table(state: DataFrame) -> DataFrame:
    v = VERSION
    return state.select(
        "id", *[F.col(f"{v}.{c}").alias(c) for c in POSTING_VALUES[:6]],
        F.col(f"{v}.src").alias("source_file"), F.col(f"{v}.modified").alias("file_modified"),
    )


def latest_posting_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting id's latest delivered version."""
    return posting_snapshot_table(posting_snapshot_state(read_postings(spark, data_dir)))


def advert_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each advert's status: one row per run of an unchanged status."""
    records = _advert_records(read_postings(spark, data_dir)).select("advert_id", *RECORD_ORDER, "status")
    flagged = with_earlier(records, ["advert_id"], RECORD_ORDER, ["status"])
    starts = flagged.where(~F.col("prev_exists") | differs("status", "prev_status")).select(
        "advert_id", *RECORD_ORDER, "status"
    )
    runs = with_earlier(starts, ["advert_id"], RECORD_ORDER, ["file_modified"], prefix="next_", backwards=True)
    return runs.select(
        "advert_id",
        "status",
        F.col("file_modified").alias("valid_from"),
        F.col("next_file_modified").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )


def company_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (company, sector) pair with first and last sighting and whether it is current."""
    records = read_postings(spark, data_dir).where(F.col("company").isNotNull() & F.col("sector").isNotNull())
    pairs = records.groupBy("company", "sector").agg(
        F.min("file_modified").alias("first_seen"),
        F.max("file_modified").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("records"),
    )
    current = records.groupBy("company").agg(F.max(F.struct(*RECORD_ORDER, "sector")).alias("v")).select(
        F.col("company").alias("_c"), F.col("v.sector").alias("_current")
    )
    joined = pairs.join(current, pairs["company"] == current["_c"], "left")
    return joined.select(
        "company", "sector", "first_seen", "last_seen", "records",
        F.coalesce(F.col("sector") == F.col("_current"), F.lit(False)).alias("is_current"),
    )


def advert_lifetimes(postings: DataFrame) -> DataFrame:
    """Per advert: publication, first closed delivery and the days between, with its latest sector and delivery."""
    closed = F.col("adverts.status").isin(CLOSED_STATUSES)
    per_advert = postings.where(F.col("adverts.id").isNotNull()).groupBy(F.col("adverts.id").alias("advert_id")).agg(
        F.min(F.struct(*RECORD_ORDER, F.col("adverts.publicationDateTime").alias("pub"))).alias("first"),
        F.min(F.when(closed, F.struct(*RECORD_ORDER))).alias("closed"),
        F.max(F.struct(*RECORD_ORDER, "sector")).alias("latest"),
    )
    published = epoch_to_date(F.col("first.pub"))
    closed_seen = F.col("closed.file_modified")
    return per_advert.select(
        "advert_id",
        published.alias("published"),
        closed_seen.alias("closed_seen"),
        F.datediff(F.to_date(closed_seen), published).cast("int").alias("days_open"),
        "latest.sector",
        F.col("latest.file_modified").alias("last_seen"),
    )


def advert_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an advert's publication to the first delivery that shows it closed."""
    return advert_lifetimes(read_postings(spark, data_dir)).select("advert_id", "published", "closed_seen", "days_open")


def posting_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each re-delivery of a posting: status and active-days changes and the applicant delta."""
    records = read_postings(spark, data_dir).where(F.col("id").isNotNull()).select(
        "id",
        *RECORD_ORDER,
        F.col("adverts.status").alias("status"),
        F.col("adverts.activeDays").alias("active_days"),
        F.coalesce(applicant_count(), F.lit(0)).alias("applicants_n"),
    )
    paired = with_earlier(records, ["id"], RECORD_ORDER, ["status", "active_days", "applicants_n"]).where("prev_exists")
    return paired.select(
        "id",
        "source_file",
        "record_no",
        differs("status", "prev_status").alias("status_changed"),
        differs("active_days", "prev_active_days").alias("active_days_changed"),
        (F.col("applicants_n") - F.col("prev_applicants_n")).cast("int").alias("applicant_delta"),
    )


def applicant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of applications per applicant name, split where the gap exceeds an hour.

    A session starts at a name's first application or after a gap above 3,600 seconds. Each later
    application finds the start before it in a sorted pass, so a very frequent name is not processed
    by a single task.
    """
    postings = read_postings(spark, data_dir).where(F.col("id").isNotNull())
    apps = (
        postings.select("id", F.explode("applicants").alias("a"))
        .where(F.col("a").isNotNull())
        .select(
            "id",
            F.col("a.firstName").alias("first_name"),
            F.col("a.lastName").alias("last_name"),
            F.col("a.applicationDate").alias("t"),
        )
        .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & plausible_seconds("t"))
        .distinct()
    )
    names = ["first_name", "last_name"]
    gaps = with_earlier(apps, names, ["t", "id"], ["t"])
    flagged = gaps.withColumn("starts", ~F.col("prev_exists") | ((F.col("t") - F.col("prev_t")) > 3600)).select(*names, "t", "id", "starts")
    placed = with_earlier(flagged, names, ["t", "id"], ["t"], prefix="start_", among=F.col("starts"))
    start = F.when(F.col("starts"), F.col("t")).otherwise(F.col("start_t"))
    sessions = placed.groupBy(*names, start.alias("start")).agg(F.max("t").alias("end"), F.count(F.lit(1)).alias("applications"))
    return sessions.select(
        *names, epoch_to_timestamp("start").alias("session_start"), epoch_to_timestamp("end").alias("session_end"), "applications"
    )
