"""Jobs over the loaded star: the tables themselves, their counts, and reports read through them.

Each public function takes ``(spark, data_dir)`` and reads the ``postings`` table of that
folder: posting records of landing files, each file being one batch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import epoch_to_date, key_to_date
from starforge.functions.text import normalized_text
from starforge.model import DATE_TABLE, DIMENSIONS, FACTS, STAGING_COLUMNS, STAGING_TABLE
from starforge.operators.dimensions import any_null
from starforge.operators.flatten import applicant_count
from starforge.operators.keys import assign_surrogate_keys, materialize
from starforge.plans.star_load import StarLoad, run_load, warehouse_row_counts
from starforge.session import scratch_dir
from starforge.sources.tables import read_postings
from starforge.sources.warehouse import LoadInterrupted, Warehouse, create_star, refresh_star


def _dimension_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return StarLoad(read_postings(spark, data_dir)).full_dimension(table).drop("load_id")


def load_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_company")


def load_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_job")


def load_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert status dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_status")


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_location")


def load_dim_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_advert")


def load_dim_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant dimension after loading every postings file in order."""
    return _dimension_table(spark, data_dir, "dim_applicant")


def load_fact_job_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert fact table after loading every postings file in order."""
    return StarLoad(read_postings(spark, data_dir)).full_fact("fact_job_advert").drop("load_id")


def load_fact_job_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant fact table after loading every postings file in order."""
    return StarLoad(read_postings(spark, data_dir)).full_fact("fact_job_applicant").drop("load_id")


def load_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every postings file into an empty warehouse; row counts of the written tables."""
    warehouse = Warehouse(spark, scratch_dir(spark, "star"))
    run_load(warehouse, read_postings(spark, data_dir))
    return warehouse_row_counts(warehouse)


def load_star_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts when postings without applicants still reach jobs, adverts and advert facts."""
    return StarLoad(read_postings(spark, data_dir), keep_empty=True).row_counts()


def load_dims_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member counts of the six dimensions when NULL key parts match each other."""
    load = StarLoad(read_postings(spark, data_dir), null_safe=True)
    parts = [
        load.full_dimension(d.table).agg(F.count(F.lit(1)).alias("member_count")).select(
            F.lit(d.table).alias("table_name"), "member_count"
        )
        for d in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def retry_load_same_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the load after some writes, rerun it under the same load ids, replay the last batch.

    All batches load in one run, so the interruption hits every one of them. Returns the row counts
    readers see afterwards, which equal those of one clean load.
    """
    postings = read_postings(spark, data_dir)
    warehouse = Warehouse(spark, scratch_dir(spark, "retry"))
    try:
        run_load(warehouse, postings, first_load_id=1, stop_after=4)
    except LoadInterrupted:
        pass
    load = run_load(warehouse, postings, first_load_id=1)
    last = load.batches.agg(F.max_by("source_file", "load_id").alias("f"), F.max("load_id").alias("i")).first()
    if last["f"] is not None:
        run_load(warehouse, postings.where(F.col("source_file") == last["f"]), first_load_id=int(last["i"]))
    return warehouse_row_counts(warehouse)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary of a newly created star, with how many rows fill each column after a load."""
    warehouse, database = Warehouse(spark, scratch_dir(spark, "star")), f"analytics_{uuid.uuid4().hex[:12]}"
    tables = create_star(warehouse, database)
    run_load(warehouse, read_postings(spark, data_dir))
    refresh_star(warehouse, database)
    parts = []
    for table in tables:
        name = table.split(".")[1]
        stored = table if name in (STAGING_TABLE, DATE_TABLE) else f"{table}_loads"
        described = [(r.col_name, r.data_type) for r in spark.sql(f"DESCRIBE TABLE {stored}").collect()]
        columns = [(c, "timestamp" if kind == "timestamp_ntz" else kind) for c, kind in described[: len(spark.table(table).columns)]]
        filled = spark.table(table).agg(*[F.count(c).alias(c) for c, _ in columns])
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(kind).alias("data_type"), F.col(c).alias("filled")) for i, (c, kind) in enumerate(columns, 1)]
        parts.append(filled.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def surrogate_keys_for_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for every distinct (company, sector) pair of postings that have applicant elements."""
    postings = read_postings(spark, data_dir)
    pairs = postings.where(F.coalesce(applicant_count(), F.lit(0)) > 0).select("company", "sector").distinct()
    keyed = assign_surrogate_keys(pairs, ["company", "sector"], "key")
    return keyed.select("key", "company", "sector")


def stage_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after every file was staged in turn: the last accepted batch's rows."""
    return StarLoad(read_postings(spark, data_dir)).staging_table().select(*STAGING_COLUMNS)


def _members(load: StarLoad) -> DataFrame:
    """All dimension members as (dimension, part1, part2, load_id, has_null)."""
    load.compute_dimensions([d.table for d in DIMENSIONS])
    parts = []
    for d in DIMENSIONS:
        dim = load.full_dimension(d.table)
        cols = list(d.target_cols)
        parts.append(
            dim.select(
                F.lit(d.name).alias("dimension"),
                F.col(cols[0]).cast("string").alias("part1"),
                (F.col(cols[1]) if len(cols) > 1 else F.lit(None)).cast("string").alias("part2"),
                "load_id",
                any_null(cols).alias("has_null"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def new_members_last_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys the newest accepted batch adds to each dimension."""
    load = StarLoad(read_postings(spark, data_dir))
    last = load.last_accepted_load_id
    return _members(load).where(F.col("load_id") == F.lit(last if last is not None else -1)).select(
        "dimension", "part1", "part2"
    )


def dimension_growth_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members each accepted batch adds to each dimension, and how many of them hold a NULL."""
    load = StarLoad(read_postings(spark, data_dir))
    grown = _members(load).groupBy("load_id", "dimension").agg(
        F.count(F.lit(1)).alias("new_members"), F.count(F.when(F.col("has_null"), 1)).alias("null_key_members")
    )
    names = F.array(*[F.lit(d.name) for d in DIMENSIONS])
    grid = load.batches.where("accepted").select("load_id", "source_file", F.explode(names).alias("dimension"))
    return grid.join(grown, ["load_id", "dimension"], "left").select(
        "source_file",
        "dimension",
        F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members"),
        F.coalesce("null_key_members", F.lit(0)).cast("long").alias("null_key_members"),
    )


def null_key_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with a NULL part and how many members each has piled up (one per batch holding it)."""
    load = StarLoad(read_postings(spark, data_dir))
    return (
        _members(load)
        .where("has_null")
        .groupBy("dimension", "part1", "part2")
        .agg(F.count(F.lit(1)).cast("long").alias("members"))
    )


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact table and key column: facts whose key stayed NULL, and all facts."""
    load = StarLoad(read_postings(spark, data_dir)).prepare()
    parts = []
    for f in FACTS:
        facts = load.full_fact(f.table)
        agg = facts.agg(
            F.count(F.lit(1)).alias("facts"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in f.key_order]
        )
        stacked = agg.select(
            "facts",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_keys")) for c in f.key_order])
            ).alias("k"),
        )
        parts.append(
            stacked.select(
                F.lit(f.table).alias("table_name"),
                "k.column_name",
                F.col("k.null_keys").cast("long").alias("null_keys"),
                F.col("facts").cast("long").alias("facts"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def star_advert_facts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advert facts per status and publication year, read through the dimensions."""
    load = StarLoad(read_postings(spark, data_dir))
    facts = load.full_fact("fact_job_advert")
    status = load.full_dimension("dim_status").select("dim_status_id", "status")
    joined = facts.join(status, "dim_status_id", "left")
    year = F.year(key_to_date("publication_date_id"))
    return joined.groupBy(F.col("status"), year.alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("facts"), F.avg("active_days").cast("double").alias("avg_active_days")
    )


def star_monthly_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant facts per company and month of the application date, read through the dimensions."""
    load = StarLoad(read_postings(spark, data_dir))
    facts = load.full_fact("fact_job_applicant").where(F.col("application_date_id").isNotNull())
    company = load.full_dimension("dim_company").select("dim_company_id", "company_name", "company_sector")
    day = key_to_date("application_date_id")
    return (
        facts.join(company, "dim_company_id", "left")
        .groupBy("company_name", "company_sector", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("facts"))
    )


def applicant_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant facts with their dimension members spelled out instead of surrogate keys."""
    load = StarLoad(read_postings(spark, data_dir))
    facts = load.full_fact("fact_job_applicant")
    company = load.full_dimension("dim_company").select("dim_company_id", "company_name", "company_sector")
    job = load.full_dimension("dim_job").select("dim_job_id", F.col("id").alias("job_id"), "title")
    location = load.full_dimension("dim_location").select("dim_location_id", "city")
    applicant = load.full_dimension("dim_applicant").select("dim_applicant_id", "first_name", "last_name")
    joined = (
        facts.join(company, "dim_company_id", "left")
        .join(job, "dim_job_id", "left")
        .join(location, "dim_location_id", "left")
        .join(applicant, "dim_applicant_id", "left")
    )
    return joined.select(
        "company_name",
        "company_sector",
        "job_id",
        "title",
        "city",
        "first_name",
        "last_name",
        key_to_date("application_date_id").alias("application_date"),
        "age",
    )


def redelivered_fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advert states that recur in two or more accepted batches, each adding an advert fact again."""
    load = StarLoad(read_postings(spark, data_dir))
    state = [
        "adverts_id",
        "adverts_applyurl",
        "company",
        "sector",
        "id",
        "title",
        "adverts_status",
        "city",
        "publication_day",
        "adverts_activedays",
    ]
    rows = load.staging_rows.select(
        "load_id", *state[:8], epoch_to_date("adverts_publicationdatetime").alias("publication_day"), "adverts_activedays"
    ).distinct()
    return (
        rows.groupBy(*state)
        .agg(F.count(F.lit(1)).cast("long").alias("batches"))
        .where(F.col("batches") >= 2)
    )



def dimension_member_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members added per dimension and month, and how many repeat an earlier one except for case, spaces or form.

    Of the members that share a normalised key, all but the first count as variants; keys with a NULL
    part never do.
    """
    load = StarLoad(read_postings(spark, data_dir))
    months = load.batches.select("load_id", F.trunc("file_modified", "month").alias("month"))
    members = _members(load)
    # Each distinct text is normalised once.
    texts = members.select(F.explode(F.array("part1", "part2")).alias("text")).where("text IS NOT NULL").distinct()
    forms = materialize(texts.withColumn("form", normalized_text("text")))
    for part in ("part1", "part2"):
        members = members.join(forms.select(F.col("text").alias(part), F.col("form").alias(f"{part}_form")), part, "left")
    members = materialize(members.select("dimension", "load_id", "has_null", "part1_form", "part2_form"))
    dated = members.join(months, "load_id")
    added = dated.groupBy("dimension", "month").agg(F.count(F.lit(1)).alias("members_added"), F.count_if(~F.col("has_null")).alias("keys"))
    firsts = members.where(~F.col("has_null")).groupBy("dimension", "part1_form", "part2_form").agg(F.min("load_id").alias("load_id"))
    firsts = firsts.join(months, "load_id").groupBy("dimension", "month").agg(F.count(F.lit(1)).alias("firsts"))
    variants = F.col("keys") - F.coalesce("firsts", F.lit(0))
    return added.join(firsts, ["dimension", "month"], "left").select("dimension", "month", "members_added", variants.alias("variant_members"))
