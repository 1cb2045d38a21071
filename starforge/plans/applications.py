"""Application analytics: re-sent applications counted once, then grouped for dashboards.

An application is a non-NULL applicant element of a posting with a non-NULL id, identified by
(posting id, first name, last name, application time), NULLs equal and text exact. It takes the
company, sector, city, title and publication time of the latest record holding it, and the
smallest non-NULL age among its elements there. Every report below starts from
:func:`applications`, a single hash aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import (
    date_key,
    day_of_week,
    epoch_to_date,
    plausible_seconds,
    week_of_year,
)
from starforge.model import CALENDAR_DAYS, CALENDAR_START
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.snapshots import RECORD_ORDER
from starforge.sources.tables import read_postings

APPLICATION_KEY = ["id", "first_name", "last_name", "application_date"]
ATTRIBUTES = ("company", "sector", "city", "title", "publication")


def application_elements(postings: DataFrame) -> DataFrame:
    """Non-NULL applicant elements of postings with an id, with their record's attributes."""
    # Project before exploding, so the scan reads only the nested fields used here.
    needed = postings.where(F.col("id").isNotNull()).select(
        *RECORD_ORDER,
        "id",
        "company",
        "sector",
        "city",
        "title",
        F.col("adverts.publicationDateTime").alias("publication"),
        "applicants",
    )
    exploded = needed.select(
        *RECORD_ORDER, "id", "company", "sector", "city", "title", "publication",
        F.posexplode("applicants").alias("element_no", "a"),
    )
    return exploded.where(F.col("a").isNotNull()).select(
        *RECORD_ORDER,
        "element_no",
        "id",
        "company",
        "sector",
        "city",
        "title",
        "publication",
        F.col("a.firstName").alias("first_name"),
        F.col("a.lastName").alias("last_name"),
        F.col("a.applicationDate").alias("application_date"),
        F.col("a.age").alias("age"),
    )


def deduplicate_applications(postings: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per distinct application with attributes from its latest record.

    Every application carries its attributes through the shuffle, so name only those needed.
    """
    elements = application_elements(postings)
    # Ordering inside the latest record: an element with an age beats one without, as NULL is the
    # least value, and the smallest age wins, so max() yields the record's minimum non-NULL age.
    latest = F.struct(*RECORD_ORDER, (-F.col("age").cast("long")).alias("neg_age"), *attributes)
    grouped = elements.groupBy(*APPLICATION_KEY).agg(
        F.max(latest).alias("v"), F.min("file_modified").alias("first_seen")
    )
    return grouped.select(
        *APPLICATION_KEY,
        epoch_to_date("application_date").alias("application_day"),
        *[f"v.{name}" for name in attributes if name != "publication"],
        (-F.col("v.neg_age")).cast("int").alias("age"),
        "first_seen",
        *[f"v.{name}" for name in attributes if name == "publication"],
    )


def calendar_applications(postings: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Deduplicated applications whose day lies within the calendar."""
    apps = deduplicate_applications(postings, attributes)
    return apps.where(date_key("application_date").isNotNull()).withColumn("day", F.col("application_day"))


def dedup_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications re-sent across deliveries collapsed to one row each."""
    return deduplicate_applications(read_postings(spark, data_dir)).drop("publication")


def applications_by_company_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and distinct applicant names per company and calendar month."""
    apps = calendar_applications(read_postings(spark, data_dir))
    return apps.groupBy("company", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("applications"),
        F.count_distinct(F.struct("first_name", "last_name")).cast("long").alias("applicants"),
    )


def applications_by_city_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per city, calendar year and ISO week number."""
    apps = calendar_applications(read_postings(spark, data_dir))
    return apps.groupBy(
        "city", F.year("day").cast("int").alias("year"), week_of_year("day").cast("int").alias("week_of_year")
    ).agg(F.count(F.lit(1)).cast("long").alias("applications"))


def top_companies_by_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the most applications, ties broken by name."""
    apps = calendar_applications(read_postings(spark, data_dir)).where(F.col("company").isNotNull())
    counts = apps.groupBy("company").agg(F.count(F.lit(1)).cast("long").alias("applications"))
    top = counts.orderBy(F.col("applications").desc(), F.col("company").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("applications").desc(), F.col("company").asc()))
    return top.select(rank.cast("int").alias("rank"), "company", "applications")


def _time_to_apply(apps: DataFrame) -> DataFrame:
    pub, app = F.col("publication"), F.col("application_date")
    return apps.where(plausible_seconds(pub) & plausible_seconds(app) & (app >= pub)).select(
        *APPLICATION_KEY, "sector", ((app - pub) / F.lit(86400.0)).alias("days")
    )


def numbered_values(df: DataFrame, group_col: str, value_col: str, tie_cols: Sequence[str] = ()) -> DataFrame:
    """A written copy of the values, numbered in order: group ``_g``, value ``_v`` and position ``_pos``."""
    values = df.select(F.col(group_col).alias("_g"), F.col(value_col).alias("_v"), *tie_cols)
    return assign_surrogate_keys(values, ["_g", "_v", *tie_cols], "_pos")


def lower_medians(df: DataFrame, group_col: str, value_col: str, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Exact lower median of ``value_col`` per group: the smallest value with at least half the
    group's values at or below it.

    Rows are numbered globally in (group, value, ties) order by the range-partitioned numbering,
    so a group holding most rows is still spread over many tasks; the median is then the row at
    position ``first + ceil(n / 2) - 1`` of its group.
    """
    return medians_of_numbered(numbered_values(df, group_col, value_col, tie_cols), group_col)


def medians_of_numbered(numbered: DataFrame, group_col: str) -> DataFrame:
    """The lower medians of :func:`numbered_values`."""
    bounds = numbered.groupBy("_g").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    target = bounds.select((F.col("_first") + F.ceil(F.col("_n") / F.lit(2)) - F.lit(1)).cast("long").alias("_pos"))
    picked = numbered.join(target, "_pos")
    return picked.select(F.col("_g").alias(group_col), F.col("_v").alias("median"))


def time_to_apply_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from publication to application per sector: count, exact lower median and mean."""
    days = _time_to_apply(calendar_applications(read_postings(spark, data_dir), ("sector", "publication")))
    # The applications are told apart once; both figures read the numbered copy. Ties keep hot values spread over tasks.
    numbered = numbered_values(days, "sector", "days", ["application_date", "id"])
    stats = numbered.groupBy(F.col("_g").alias("sector")).agg(
        F.count(F.lit(1)).cast("long").alias("applications"), F.avg("_v").alias("mean_days")
    )
    medians = medians_of_numbered(numbered, "sector").withColumnRenamed("sector", "_sector")
    joined = stats.join(medians, stats["sector"].eqNullSafe(medians["_sector"]), "left")
    return joined.select("sector", "applications", F.col("median").alias("median_days"), "mean_days")


def approx_time_to_apply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of days to apply per sector, in one pass.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and merges summaries
    across partitions; accuracy 10,000 bounds the rank error at 1/10,000 of the group size.
    """
    days = _time_to_apply(deduplicate_applications(read_postings(spark, data_dir), ("sector", "publication")))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], 10000)
    return days.groupBy("sector").agg(F.count(F.lit(1)).cast("long").alias("applications"), q.alias("q")).select(
        "sector", "applications", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def age_band(age: str) -> Column:
    """Ten-year band of an age column, with bands for unknown and implausible ages."""
    years = F.col(age)
    return (
        F.when(years.isNull(), "unknown")
        .when((years < 14) | (years > 100), "invalid")
        .when(years < 20, "under_20")
        .when(years < 30, "20_29")
        .when(years < 40, "30_39")
        .when(years < 50, "40_49")
        .when(years < 60, "50_59")
        .otherwise("60_plus")
    )


def applicant_age_bands_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per sector and ten-year age band, unknown and implausible ages kept."""
    apps = calendar_applications(read_postings(spark, data_dir))
    return apps.groupBy("sector", age_band("age").alias("band")).agg(F.count(F.lit(1)).cast("long").alias("applications"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications by UTC day of week (Sunday 1) and hour, with each cell's share of the total."""
    apps = calendar_applications(read_postings(spark, data_dir))
    hour = F.call_function("div", F.pmod(F.col("application_date"), F.lit(86400)), F.lit(3600)).cast("int")
    cells = apps.groupBy(day_of_week("day").cast("int").alias("day_of_week"), hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("applications")
    )
    # At most 7 * 24 rows remain, so the total is a window over that small result.
    total = F.sum("applications").over(Window.partitionBy())
    return cells.select("day_of_week", "hour", "applications", (F.col("applications") / total).alias("share"))


def applications_rollup_sector_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per sector and city, per sector, and in total, in one rollup."""
    apps = calendar_applications(read_postings(spark, data_dir))
    rolled = apps.rollup("sector", "city").agg(
        F.count(F.lit(1)).cast("long").alias("applications"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "sector", "city", "applications")


def repeat_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that applied to three or more distinct postings, with their distinct companies."""
    elements = application_elements(read_postings(spark, data_dir)).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    )
    per_name = elements.groupBy("first_name", "last_name").agg(
        F.count_distinct("id").cast("long").alias("postings"),
        F.count_distinct("company").cast("long").alias("companies"),
    )
    return per_name.where(F.col("postings") >= 3)


def applicants_per_advert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many adverts received each number of distinct applications (0 included)."""
    postings = read_postings(spark, data_dir).where(F.col("adverts.id").isNotNull())
    adverts = postings.select(F.col("adverts.id").alias("advert_id")).distinct()
    apps = (
        postings.select(F.col("adverts.id").alias("advert_id"), F.explode("applicants").alias("a"))
        .where(F.col("a").isNotNull())
        .select("advert_id", "a.firstName", "a.lastName", "a.applicationDate")
        .distinct()
        .groupBy("advert_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_advert = adverts.join(apps, "advert_id", "left").select(F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return per_advert.groupBy("n").agg(F.count(F.lit(1)).cast("long").alias("adverts"))


def adverts_by_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts by their latest status and month of publication, with mean active days."""
    postings = read_postings(spark, data_dir).where(F.col("adverts.id").isNotNull())
    latest = postings.groupBy(F.col("adverts.id").alias("advert_id")).agg(
        F.max(F.struct(*RECORD_ORDER, F.col("adverts").alias("adverts"))).alias("v")
    )
    pub = F.col("v.adverts.publicationDateTime")
    dated = latest.where(date_key(pub).isNotNull()).select(
        F.col("v.adverts.status").alias("status"),
        F.trunc(epoch_to_date(pub), "month").alias("month"),
        F.col("v.adverts.activeDays").alias("active_days"),
    )
    return dated.groupBy("status", "month").agg(
        F.count(F.lit(1)).cast("long").alias("adverts"), F.avg("active_days").alias("avg_active_days")
    )



# Reference SQL (DuckDB dialect) over the postings table.

DEDUP_APPLICATIONS_SQL = """
WITH e AS (
  SELECT p.file_modified, p.source_file, p.record_no, p.id, p.company, p.sector, p.city, p.title,
         a.firstName AS first_name, a.lastName AS last_name, a.applicationDate AS application_date, a.age
  FROM postings p, unnest(p.applicants) AS t(a)
  WHERE p.id IS NOT NULL AND a IS NOT NULL),
r AS (
  SELECT id, first_name, last_name, application_date, file_modified, source_file, record_no,
         any_value(company) AS company, any_value(sector) AS sector, any_value(city) AS city,
         any_value(title) AS title, min(age) AS age
  FROM e GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, first_name, last_name, application_date
                               ORDER BY file_modified DESC, source_file DESC, record_no DESC) AS rn,
         min(file_modified) OVER (PARTITION BY id, first_name, last_name, application_date) AS first_seen
  FROM r)
SELECT id, first_name, last_name, application_date,
       CASE WHEN application_date BETWEEN -62135596800 AND 253402300799
            THEN CAST(DATE '1970-01-01' + CAST(floor(application_date / 86400) AS INTEGER) AS DATE) END AS application_day,
       company, sector, city, title, age, first_seen
FROM ranked WHERE rn = 1
"""


def open_adverts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts open on each calendar day per sector, from their publication date and active days.

    An advert counts as delivered last. Instead of a row per advert and day, each advert adds one on
    its first day and takes one off after its last; running sums of those changes give the counts. A
    sector has at most one change per calendar day, however many adverts it has.
    """
    state = F.struct("sector", F.col("adverts.publicationDateTime").alias("published"), F.col("adverts.activeDays").alias("days"))
    latest = read_postings(spark, data_dir).where(F.col("adverts.id").isNotNull()).groupBy("adverts.id").agg(F.max_by(state, F.struct(*RECORD_ORDER)).alias("advert"))
    # Days are counted from the first of the calendar; an advert may have opened before it.
    first = F.floor(F.col("advert.published") / 86400).cast("long") - F.unix_date(F.to_date(F.lit(CALENDAR_START)))
    spans = latest.where("advert.days >= 1").select("advert.sector", first.alias("first"), (first + F.col("advert.days")).alias("end"))
    spans = spans.where((F.col("end") > 0) & (F.col("first") < CALENDAR_DAYS))
    changes = spans.select(
        "sector",
        F.inline(F.array(
            F.struct(F.greatest("first", F.lit(0)).alias("from_day"), F.lit(1).alias("change")),
            F.struct(F.least("end", F.lit(CALENDAR_DAYS)).alias("from_day"), F.lit(-1).alias("change")),
        )),
    ).groupBy("sector", "from_day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("sector").orderBy("from_day")
    levels = changes.select("sector", "from_day", F.lead("from_day").over(by_day).alias("next"), F.sum("change").over(by_day).alias("open_adverts"))
    days = levels.where("open_adverts > 0").withColumn("day", F.explode(F.sequence("from_day", F.col("next") - 1)))
    return days.select(F.date_add(F.to_date(F.lit(CALENDAR_START)), F.col("day").cast("int")).alias("day"), "sector", "open_adverts")
