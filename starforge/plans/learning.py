"""Learned fill-ins: a missing sector, and the number of applications an advert will draw.

Both models are grouped statistics learned with aggregations, so training is one shuffle and
scoring one join: the most frequent sector per company (then per title, then overall), and the
median application count of other adverts of the company (then of the sector, then overall).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import materialize
from starforge.operators.snapshots import RECORD_ORDER
from starforge.plans.applications import lower_medians
from starforge.sources.tables import read_postings

# Predictions of applicant counts.
FOLDS = 5
MIN_ADVERTS = 20


def _mode(df: DataFrame, key: str, label: str, name: str) -> DataFrame:
    counts = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    # Highest count first, then the smallest label: min over (-count, label).
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(label).alias("v"))).alias("b"))
    return best.select(key, F.col("b.v").alias(name))


def impute_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sector for postings without one, from their company, else their title."""
    postings = read_postings(spark, data_dir)
    training = postings.where(F.col("sector").isNotNull())
    by_company = _mode(training.where(F.col("company").isNotNull()), "company", "sector", "by_company")
    by_title = _mode(training.where(F.col("title").isNotNull()), "title", "sector", "by_title")
    overall = _mode(training.select(F.lit(1).alias("all"), "sector"), "all", "sector", "overall")
    targets = postings.where(F.col("sector").isNull() & F.col("company").isNotNull()).select(
        "source_file", "record_no", "company", "title", F.lit(1).alias("all")
    )
    scored = (
        targets.join(by_company, "company", "left")
        .join(by_title, "title", "left")
        .join(F.broadcast(overall), "all", "left")
    )
    return scored.select(
        "source_file",
        "record_no",
        F.coalesce("by_company", "by_title", "overall").alias("predicted_sector"),
    ).where(F.col("predicted_sector").isNotNull())


def advert_labels(postings: DataFrame) -> DataFrame:
    """Per advert id: features of its latest record and the number of distinct applications."""
    records = postings.where(F.col("adverts.id").isNotNull())
    features = records.groupBy(F.col("adverts.id").alias("advert_id")).agg(
        F.max(
            F.struct(*RECORD_ORDER, "title", "company", "sector", "city", F.col("adverts.activeDays").alias("active_days"))
        ).alias("f")
    )
    apps = (
        records.select(F.col("adverts.id").alias("advert_id"), F.explode("applicants").alias("a"))
        .where(F.col("a").isNotNull())
        .select("advert_id", "a.firstName", "a.lastName", "a.applicationDate")
        .distinct()
        .groupBy("advert_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return features.join(apps, "advert_id", "left").select(
        "advert_id",
        F.col("f.company").alias("company"),
        F.col("f.title").alias("title"),
        F.col("f.sector").alias("sector"),
        F.col("f.city").alias("city"),
        F.col("f.active_days").alias("active_days"),
        F.coalesce("n", F.lit(0)).cast("long").alias("actual"),
    )


def predict_applicant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted applications per advert, never from the advert's own count.

    Adverts are split into ``FOLDS`` parts. Each is predicted by the median of its company, then of
    its sector, over the other parts, where at least ``MIN_ADVERTS`` adverts support it, and else by
    the median of all. Where that is no better over all adverts than the plain median, the features
    tell nothing and the plain median is used.
    """
    fold = F.pmod(F.xxhash64("advert_id"), F.lit(FOLDS)).cast("int")
    labelled = materialize(advert_labels(read_postings(spark, data_dir)).withColumn("fold", fold))
    counts = labelled.select("advert_id", F.col("actual").cast("double").alias("y"), "company", "sector", "fold")
    overall = lower_medians(counts.withColumn("every", F.lit(0)), "every", "y", ["advert_id"]).select(F.col("median").alias("plain"))
    scored = labelled.join(F.broadcast(overall), how="left")
    others = counts.withColumn("for_fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("fold != for_fold")
    for feature in ("company", "sector"):
        keyed = others.where(F.col(feature).isNotNull()).withColumn("key", F.struct(F.col(feature), F.col("for_fold").alias("fold")))
        known = keyed.groupBy("key").count().where(F.col("count") >= MIN_ADVERTS).join(lower_medians(keyed, "key", "y", ["advert_id"]), "key")
        known = known.select(F.col(f"key.{feature}").alias(feature), "key.fold", F.col("median").alias(f"by_{feature}"))
        scored = scored.join(known, [feature, "fold"], "left")
    scored = materialize(scored.withColumn("learned", F.coalesce("by_company", "by_sector", "plain")))
    errors = scored.agg(*[F.avg(F.abs(F.col("actual") - F.col(c))).alias(c) for c in ("learned", "plain")]).first()
    best = "learned" if errors["learned"] is not None and errors["learned"] < errors["plain"] else "plain"
    return scored.select("advert_id", "actual", F.col(best).alias("predicted"))
