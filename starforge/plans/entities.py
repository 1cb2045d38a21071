"""Entity resolution over postings: company aliases, reposted jobs and companies that share talent.

Company aliases are linked through shared keys (a normalised name, an apply-URL host). Each key's
members are linked to the key's least member only, so a key shared by very many values adds one edge
per value, never one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import normalized_text, url_host
from starforge.operators.components import connected_components, star_edges
from starforge.operators.keys import materialize
from starforge.operators.overlaps import overlap_components
from starforge.operators.spellings import near_spellings
from starforge.sources.tables import read_postings

# Postings are nearly the same up to this many changed, added or missing letters, and a tenth of all.
MOST_EDITS = 3
# A title, company or city that as many different texts use is a name of its own, not a typing error.
ESTABLISHED = 3
# Companies compete for candidates when they share as many applicant names.
SHARED_NAMES = 5
TEXT_FIELDS = ("title", "company", "city")


def company_alias_groups(postings: DataFrame) -> DataFrame:
    """``(company, canonical, group_size)`` for every distinct non-NULL company value."""
    rows = postings.where(F.col("company").isNotNull()).select("company", url_host(F.col("adverts.applyUrl")).alias("host"))
    names = rows.select("company").distinct()
    normal = names.withColumn("norm", normalized_text("company"))
    edges = star_edges(normal, "norm", "company").unionByName(star_edges(rows, "host", "company"))
    components = connected_components(names.select(F.col("company").alias("node")), edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("company"), F.col("component").alias("canonical"), "group_size"
    )


def resolve_company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name variants and brands sharing an apply-URL host, mapped to one canonical name."""
    return company_alias_groups(read_postings(spark, data_dir))


def _posting_text(c: str) -> F.Column:
    # Case, accents' composition, punctuation and runs of white space do not tell postings apart.
    cleaned = F.regexp_replace(normalized_text(c), r"[\p{P}\p{S}]+", " ")
    return F.trim(F.regexp_replace(cleaned, r"\s+", " "))


def _with_spellings(rows: DataFrame, field: str, spellings: DataFrame) -> DataFrame:
    """The rows, and each of them again with every other spelling of its field, adding up the edits."""
    other = spellings.select(F.col("text").alias(field), "other", "distance")
    changed = rows.join(other, field).withColumn(field, F.col("other")).withColumn("edits", F.col("edits") + F.col("distance"))
    return rows.unionByName(changed.where(F.col("edits") <= MOST_EDITS).select(*rows.columns))


def _closest_texts(texts: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` from texts with a rare title, company or city to the closest other text."""
    odd = F.lit(0)
    spellings = {}
    for field in TEXT_FIELDS:
        values = materialize(texts.groupBy(F.col(field).alias("text")).agg(F.count(F.lit(1)).alias("uses")))
        rare = values.where(F.col("uses") < ESTABLISHED).select("text")
        spellings[field] = materialize(near_spellings(rare, values.select("text"), MOST_EDITS))
        texts = texts.join(values.select(F.col("text").alias(field), F.col("uses").alias(f"{field}_uses")), field)
        odd = odd + (F.col(f"{field}_uses") < ESTABLISHED).cast("int")
    # A link leads to the text with fewer rare fields, or else more postings, so links form trees.
    texts = materialize(texts.select("text_key", *TEXT_FIELDS, F.struct(odd.alias("odd"), (-F.col("n")).alias("n"), "text_key").alias("order")))
    rows = texts.where("order.odd > 0").select(F.col("text_key").alias("src"), F.col("order").alias("src_order"), *TEXT_FIELDS, F.lit(0).alias("edits"))
    for field in TEXT_FIELDS:
        rows = _with_spellings(rows, field, spellings[field])
    met = rows.where("edits > 0").join(texts, list(TEXT_FIELDS)).where(F.col("order") < F.col("src_order"))
    met = met.where(F.col("edits") * 10 <= F.greatest(F.char_length("src"), F.char_length("text_key")))
    return met.groupBy("src").agg(F.min(F.struct("edits", "order")).alias("best")).select("src", F.col("best.order.text_key").alias("dst"))


def reposted_jobs(postings: DataFrame) -> DataFrame:
    """Posting ids grouped by title, company and city, where up to three letters may differ.

    A text with a rare spelling joins the closest text with a more common one. Texts that differ in
    common names only, such as junior and senior, stay apart. Columns: ``id``, ``text_key`` (the
    normalised text), ``representative`` (the group's least id) and ``ids`` (ids of the group, at
    least two). NULL fields count as empty; postings without an id are left out.
    """
    rows = postings.where(F.col("id").isNotNull()).select("id", *TEXT_FIELDS).distinct()
    rows = rows.select("id", *[F.coalesce(_posting_text(c), F.lit("")).alias(c) for c in TEXT_FIELDS])
    keyed = materialize(rows.withColumn("text_key", F.concat_ws(" | ", *TEXT_FIELDS)).distinct())
    texts = materialize(keyed.groupBy("text_key", *TEXT_FIELDS).agg(F.count(F.lit(1)).alias("n")))
    groups = connected_components(texts.select(F.col("text_key").alias("node")), _closest_texts(texts))
    grouped = keyed.select("id", "text_key").join(groups.withColumnRenamed("node", "text_key"), "text_key")
    sizes = grouped.groupBy("component").agg(F.count_distinct("id").cast("long").alias("ids"), F.min("id").alias("representative"))
    return grouped.join(sizes.where("ids >= 2"), "component").select("id", "text_key", "representative", "ids")


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posting ids whose title, company and city read nearly the same."""
    return reposted_jobs(read_postings(spark, data_dir))


def talent_clusters(postings: DataFrame, least: int = SHARED_NAMES) -> DataFrame:
    """``(company, cluster, cluster_size)``: companies linked by ``least`` shared applicant names.

    Names and companies match exactly. A cluster is named by its least company; applicants with a
    NULL first or last name don't count.
    """
    companies = postings.where(F.col("company").isNotNull())
    applicants = companies.select("company", F.explode("applicants").alias("a"))
    named = applicants.where(F.col("a.firstName").isNotNull() & F.col("a.lastName").isNotNull())
    members = named.select(F.col("company").alias("set"), F.struct("a.firstName", "a.lastName").alias("member"))
    found = materialize(overlap_components(companies.select(F.col("company").alias("set")), members, least))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return found.join(sizes, "component").select(F.col("set").alias("company"), F.col("component").alias("cluster"), "cluster_size")


def company_talent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that compete for the same candidates."""
    return talent_clusters(read_postings(spark, data_dir))
