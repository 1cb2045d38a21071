"""Staging views of the postings and the data-quality reports that guard the load.

Each public function takes ``(spark, data_dir)`` and reads the ``postings`` table. Everything
here is a projection, an explode or a grouped aggregate; nothing collects a file or a key's
rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import (
    date_key,
    epoch_day,
    epoch_to_date,
    epoch_to_timestamp,
    days_since_epoch,
    plausible_seconds,
)
from starforge.functions.text import normalized_text
from starforge.model import CALENDAR_DAYS, CALENDAR_START, POSTING_COLUMNS
from starforge.operators.flatten import advert_fields as _advert_fields
from starforge.operators.flatten import flatten_postings as _flatten
from starforge.operators.flatten import staging_violations
from starforge.sources.tables import read_postings

RECORD_COLUMNS = POSTING_COLUMNS + ["adverts", "applicants"]
STAGING_KEYS = ["source_file", "record_no", "element_no"]


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows: one per applicants element, postings without applicants dropped."""
    return _flatten(read_postings(spark, data_dir))


def flatten_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows, with one applicant-less row for each posting whose list is NULL or empty."""
    return _flatten(read_postings(spark, data_dir), keep_empty=True)


def advert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting record with the advert fields flat and the applicant count."""
    return _advert_fields(read_postings(spark, data_dir))


def conform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging value longer than its declared length; any row here rejects its file."""
    return staging_violations(_flatten(read_postings(spark, data_dir)), STAGING_KEYS)


def staging_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and application times of staging rows as UTC timestamps and dates."""
    staging = _flatten(read_postings(spark, data_dir))
    return staging.select(
        *STAGING_KEYS,
        epoch_to_timestamp("adverts_publicationdatetime").alias("publication_ts"),
        epoch_to_date("adverts_publicationdatetime").alias("publication_date"),
        epoch_to_timestamp("applicants_applicationdate").alias("application_ts"),
        epoch_to_date("applicants_applicationdate").alias("application_date"),
    )


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys of every staging row's publication and application times."""
    staging = _flatten(read_postings(spark, data_dir))
    return staging.select(
        *STAGING_KEYS,
        date_key("adverts_publicationdatetime").alias("publication_date_id"),
        date_key("applicants_applicationdate").alias("application_date_id"),
    )


def dropped_postings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting records that reach no table because their applicant list is NULL or empty."""
    postings = read_postings(spark, data_dir)
    reason = F.when(F.col("applicants").isNull(), F.lit("null_list")).when(
        F.size("applicants") == 0, F.lit("empty_list")
    )
    return postings.select(
        "source_file", "record_no", "id", F.col("adverts.id").alias("adverts_id"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def epoch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and application times that are negative, in milliseconds or off the calendar."""
    postings = read_postings(spark, data_dir)
    publication = F.array(
        F.struct(
            F.lit(None).cast("int").alias("element_no"),
            F.lit("publication").alias("field"),
            F.col("adverts.publicationDateTime").alias("value"),
        )
    )
    applications = F.transform(
        F.coalesce(F.col("applicants"), F.array().cast("array<struct<age:int,applicationDate:bigint,firstName:string,lastName:string>>")),
        lambda e, i: F.struct(i.cast("int").alias("element_no"), F.lit("application").alias("field"),
                              e.getField("applicationDate").alias("value")),
    )
    values = postings.select(
        "source_file", "record_no", F.explode(F.concat(publication, applications)).alias("v")
    ).select("source_file", "record_no", "v.element_no", "v.field", "v.value").where(F.col("value").isNotNull())
    first_day = days_since_epoch(CALENDAR_START)
    day = epoch_day("value")
    issue = (
        F.when(F.col("value") < 0, F.lit("negative"))
        .when(F.col("value") >= 100_000_000_000, F.lit("milliseconds"))
        .when(day < first_day, F.lit("before_calendar"))
        .when(day > first_day + CALENDAR_DAYS - 1, F.lit("after_calendar"))
    )
    return values.withColumn("issue", issue).where(F.col("issue").isNotNull())


def application_before_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications dated before their advert's publication (both plausible epoch seconds)."""
    staging = _flatten(read_postings(spark, data_dir))
    pub, app = F.col("adverts_publicationdatetime"), F.col("applicants_applicationdate")
    return staging.where(plausible_seconds(pub) & plausible_seconds(app) & (app < pub)).select(
        *STAGING_KEYS, "id", (pub - app).alias("gap_seconds")
    )


def text_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and city names that differ only by case, outer spaces or Unicode form.

    Raw values are reduced to distinct values with their record counts first, so the Python
    normaliser sees each distinct value once.
    """
    postings = read_postings(spark, data_dir)
    values = postings.select(
        F.explode(
            F.array(
                F.struct(F.lit("company").alias("column_name"), F.col("company").alias("value")),
                F.struct(F.lit("city").alias("column_name"), F.col("city").alias("value")),
            )
        ).alias("v")
    ).select("v.column_name", "v.value").where(F.col("value").isNotNull())
    raw = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
    normalized = raw.withColumn("normalized", normalized_text("value"))
    return (
        normalized.groupBy("column_name", "normalized")
        .agg(F.count(F.lit(1)).cast("long").alias("variants"), F.sum("records").cast("long").alias("records"))
        .where(F.col("variants") >= 2)
    )


def _record_json() -> F.Column:
    # Field names are part of the text, so a NULL in one field never looks like a NULL in another.
    return F.to_json(F.struct(*[F.col(c) for c in RECORD_COLUMNS]))


def repeated_files(postings: DataFrame) -> DataFrame:
    """Files whose records equal, position by position, those of an earlier file.

    Files are first grouped by record count and two independent 64-bit fingerprints summed over
    ``(record_no, record)``; each candidate is then checked record by record against the
    earliest file of its group with a join, so the result is exact.
    """
    recs = postings.select("source_file", "file_modified", "record_no", _record_json().alias("body"))
    h1 = F.xxhash64(F.col("record_no"), F.col("body")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), F.col("body"), F.col("record_no")).cast("decimal(38,0)")
    files = recs.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("records"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )
    first = files.groupBy("records", "fp1", "fp2").agg(
        F.min(F.struct("file_modified", "source_file")).alias("orig"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    candidates = files.join(first, ["records", "fp1", "fp2"]).where(
        F.col("source_file") != F.col("orig.source_file")
    ).select("source_file", F.col("orig.source_file").alias("original"), "records")
    dup = recs.select(F.col("source_file"), "record_no", F.col("body").alias("b_dup"))
    orig = recs.select(F.col("source_file").alias("original"), "record_no", F.col("body").alias("b_orig"))
    matched = (
        candidates.join(dup, "source_file")
        .join(orig, ["original", "record_no"])
        .where(F.col("b_dup") == F.col("b_orig"))
        .groupBy("source_file", "original", "records")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    return matched.where(F.col("same") == F.col("records")).select(
        "source_file", "original", F.col("records").cast("long").alias("records")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that are copies of an earlier file under a new name."""
    return repeated_files(read_postings(spark, data_dir))


def duplicate_records_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal records inside one file: the first record number and the group size."""
    postings = read_postings(spark, data_dir)
    return (
        postings.groupBy("source_file", *RECORD_COLUMNS)
        .agg(F.min("record_no").alias("first_record_no"), F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("source_file", "first_record_no", "copies")
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than 30 days after the newest publication time they contain."""
    postings = read_postings(spark, data_dir)
    pub = F.col("adverts.publicationDateTime")
    per_file = postings.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.max(F.when(plausible_seconds(pub), pub)).alias("newest"),
    ).where(F.col("newest").isNotNull())
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    modified_seconds = F.timestamp_diff("SECOND", epoch, F.col("file_modified"))
    lag = epoch_day(modified_seconds - F.col("newest")).cast("int")
    return per_file.select(
        "source_file",
        "file_modified",
        epoch_to_timestamp("newest").alias("newest_publication"),
        lag.alias("lag_days"),
    ).where(F.col("lag_days") > 30)


# Reference SQL (DuckDB dialect) over the postings table, stating what the Spark jobs return.

FLATTEN_POSTINGS_SQL = """
SELECT source_file, record_no, CAST(i - 1 AS INTEGER) AS element_no,
       id, title, company, sector, city,
       adverts.activeDays AS adverts_activedays, adverts.applyUrl AS adverts_applyurl,
       adverts.id AS adverts_id, adverts.publicationDateTime AS adverts_publicationdatetime,
       adverts.status AS adverts_status,
       applicants[i].age AS applicants_age, applicants[i].applicationDate AS applicants_applicationdate,
       applicants[i].firstName AS applicants_firstname, applicants[i].lastName AS applicants_lastname
FROM postings, range(1, len(applicants) + 1) AS r(i)
"""

DROPPED_POSTINGS_SQL = """
SELECT source_file, record_no, id, adverts.id AS adverts_id,
       CASE WHEN applicants IS NULL THEN 'null_list' ELSE 'empty_list' END AS reason
FROM postings
WHERE applicants IS NULL OR len(applicants) = 0
"""

LATE_FILES_SQL = """
WITH f AS (
  SELECT source_file, max(file_modified) AS file_modified,
         max(CASE WHEN adverts.publicationDateTime BETWEEN 0 AND 99999999999
                  THEN adverts.publicationDateTime END) AS newest
  FROM postings GROUP BY source_file)
SELECT source_file, file_modified, to_timestamp(newest)::TIMESTAMP AS newest_publication,
       CAST(floor((epoch(file_modified) - newest) / 86400) AS INTEGER) AS lag_days
FROM f
WHERE newest IS NOT NULL AND floor((epoch(file_modified) - newest) / 86400) > 30
"""
