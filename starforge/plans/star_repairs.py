"""Repairs of a loaded star: files delivered twice, variant names, and names past their retention.

Each repair works on the stored tables of a :class:`starforge.sources.warehouse.Warehouse` and
returns a report of what it changed. A second run finds nothing left to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import normalized_text
from starforge.model import DIM_APPLICANT, DIM_COMPANY, DIM_LOCATION, DIM_STATUS, DIMENSIONS, FACTS, STAGING_TABLE
from starforge.operators.keys import materialize
from starforge.plans.staging_reports import repeated_files
from starforge.plans.star_load import run_load
from starforge.session import discarded_scratch, scratch_dir
from starforge.sources.tables import read_postings
from starforge.sources.warehouse import Warehouse

# Dimensions of names that people type. Ids and URLs are exact by nature.
NAMED_DIMENSIONS = (DIM_COMPANY, DIM_STATUS, DIM_LOCATION, DIM_APPLICANT)
RETENTION_DAYS = 365


def loaded_star(spark: SparkSession, postings: DataFrame, purpose: str) -> Warehouse:
    """A new warehouse with all files of ``postings``; no other copy of their rows stays."""
    warehouse = Warehouse(spark, scratch_dir(spark, purpose))
    with discarded_scratch(spark):
        run_load(warehouse, postings)
    return warehouse


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Take everything that the loads of some files (``source_file``) appended out of the star.

    Returns ``table_name``, ``rows_removed`` and ``rows_left`` for the six dimensions and two fact
    tables. Only whole loads go, so no other row is rewritten.
    """
    loads = warehouse.log().where("status = 'complete'").join(files.select("source_file").distinct(), "source_file", "left_semi")
    loads = materialize(loads.select("load_id").distinct())
    tables = [d.table for d in DIMENSIONS] + [f.table for f in FACTS]
    gone = F.count_if(F.col("gone")).alias("rows_removed"), F.count_if(F.col("gone").isNull()).alias("rows_left")
    counts, changes = [], {}
    for table in tables:
        rows = warehouse.read(table)
        counts.append(rows.select("load_id").join(loads.withColumn("gone", F.lit(True)), "load_id", "left").agg(*gone).select(F.lit(table).alias("table_name"), "*"))
        changes[table] = (loads, rows.limit(0))
    report = materialize(reduce(DataFrame.unionByName, counts))
    if not loads.isEmpty():
        warehouse.revise(changes)
    return report


def _retired_members(members: DataFrame, spec) -> DataFrame:
    """``retired_id`` and ``surviving_id`` of members whose parts are equal once normalised."""
    parts = [normalized_text(c).alias(f"part{k}") for k, c in enumerate(spec.target_cols)]
    keyed = materialize(members.select(F.col(spec.id_col).alias("retired_id"), *parts))
    names = [c for c in keyed.columns if c != "retired_id"]
    least = keyed.groupBy(*names).agg(F.min("retired_id").alias("surviving_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = reduce(lambda a, b: a & b, [keyed[c].eqNullSafe(least[c]) for c in names])
    return materialize(keyed.join(least, same).where(F.col("retired_id") != F.col("surviving_id")).select("retired_id", "surviving_id"))


def merge_variants(warehouse: Warehouse) -> DataFrame:
    """Merge members that differ by case, outer spaces or Unicode form only into the one with the least key.

    Both fact tables refer to the survivors afterwards. All tables change in one step, and only the
    loads that hold changed rows are written anew. Returns ``table_name``, ``retired_id``,
    ``surviving_id`` and ``facts_moved`` for every retired member.
    """
    retired = {d.table: _retired_members(warehouse.read(d.table), d) for d in NAMED_DIMENSIONS}
    changes, moved = {}, []
    for spec in NAMED_DIMENSIONS:
        members = warehouse.read(spec.table)
        gone = retired[spec.table].select(F.col("retired_id").alias(spec.id_col))
        loads = materialize(members.join(gone, spec.id_col, "left_semi").select("load_id").distinct())
        changes[spec.table] = (loads, members.join(loads, "load_id", "left_semi").join(gone, spec.id_col, "left_anti"))
    for fact in FACTS:
        rows = warehouse.read(fact.table)
        columns, changed = rows.columns, F.lit(False)
        for lookup in fact.lookups:
            if lookup.dimension not in retired:
                continue
            new = f"new_{lookup.fact_col}"
            rows = rows.join(retired[lookup.dimension].select(F.col("retired_id").alias(lookup.fact_col), F.col("surviving_id").alias(new)), lookup.fact_col, "left")
            changed = changed | F.col(new).isNotNull()
        rows = materialize(rows.withColumn("changed", changed))
        for lookup in fact.lookups:
            if lookup.dimension in retired:
                old = rows.where(F.col(f"new_{lookup.fact_col}").isNotNull())
                moved.append(old.select(F.lit(lookup.dimension).alias("table_name"), F.col(lookup.fact_col).alias("retired_id")))
                rows = rows.withColumn(lookup.fact_col, F.coalesce(f"new_{lookup.fact_col}", lookup.fact_col))
        loads = rows.where("changed").select("load_id").distinct()
        changes[fact.table] = (loads, rows.join(loads, "load_id", "left_semi").select(*columns))
    facts = reduce(DataFrame.unionByName, moved).groupBy("table_name", "retired_id").agg(F.count(F.lit(1)).alias("facts_moved"))
    every = reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table_name"), "*") for table, rows in retired.items()])
    report = every.join(facts, ["table_name", "retired_id"], "left").withColumn("facts_moved", F.coalesce("facts_moved", F.lit(0)).cast("long"))
    report = materialize(report)
    if not report.isEmpty():
        warehouse.revise(changes)
    return report


def erase_applicants(warehouse: Warehouse, postings: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Set the names of applicants to NULL who were not in any loaded file for more than ``days``.

    The time runs up to the latest file of ``postings``. Keys, load times and facts stay. The files of
    earlier runs and the staging table are rewritten too, so that no copy of an erased name is left.
    Returns ``dim_applicant_id``, ``last_seen`` and ``facts``, the applicant facts that refer to it.
    """
    spark, first, last = warehouse.spark, *DIM_APPLICANT.target_cols
    accepted = warehouse.log().where("status = 'complete'").select("source_file").distinct()
    seen = postings.join(accepted, "source_file", "left_semi").select("file_modified", F.explode("applicants").alias("a"))
    seen = seen.groupBy(F.col("a.firstName").alias("first"), F.col("a.lastName").alias("last")).agg(F.max("file_modified").alias("last_seen"))
    latest = postings.agg((F.max("file_modified") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("limit"))
    report_path = scratch_dir(spark, "erasures")
    with discarded_scratch(spark):
        expired = seen.where("first IS NOT NULL OR last IS NOT NULL").join(F.broadcast(latest), F.col("last_seen") < F.col("limit"))
        expired = materialize(expired.select("first", "last", "last_seen"))

        def without_names(rows: DataFrame, a: str, b: str) -> DataFrame:
            found = rows.join(expired, rows[a].eqNullSafe(expired["first"]) & rows[b].eqNullSafe(expired["last"]), "left")
            gone = F.col("last_seen").isNotNull()
            return found.withColumn(a, F.when(~gone, F.col(a))).withColumn(b, F.when(~gone, F.col(b)))

        members = without_names(warehouse.read(DIM_APPLICANT.table), first, last).where("last_seen IS NOT NULL").select(DIM_APPLICANT.id_col, "last_seen")
        facts = warehouse.read("fact_job_applicant").groupBy(DIM_APPLICANT.id_col).agg(F.count(F.lit(1)).alias("facts"))
        report = members.join(facts, DIM_APPLICANT.id_col, "left").withColumn("facts", F.coalesce("facts", F.lit(0)).cast("long"))
        report.write.parquet(report_path)
        stored = without_names(warehouse.stored_rows(DIM_APPLICANT.table), first, last)
        touched = stored.where("last_seen IS NOT NULL").select("run").distinct()
        warehouse.overwrite_runs(DIM_APPLICANT.table, stored.drop("first", "last", "last_seen").join(touched, "run", "left_semi"))
        staged = warehouse.read(STAGING_TABLE)
        if staged is not None:
            cleared = without_names(staged, "applicants_firstname", "applicants_lastname").select(*staged.columns)
            warehouse.replace_staging(materialize(cleared))
    return spark.read.parquet(report_path)


def withdraw_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a loaded star loses and keeps when files delivered twice are taken out again."""
    postings = read_postings(spark, data_dir)
    return withdraw_files(loaded_star(spark, postings, "withdrawal"), repeated_files(postings))


def merge_variant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of a loaded star that merged into another spelling of the same name."""
    return merge_variants(loaded_star(spark, read_postings(spark, data_dir), "variants"))


def erase_expired_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants of a loaded star whose names were erased after a year without an application."""
    postings = read_postings(spark, data_dir)
    return erase_applicants(loaded_star(spark, postings, "retention"), postings)
