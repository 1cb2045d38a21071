"""Repairs of the stored star, on rows full of NULLs, repeats and variants."""

from __future__ import annotations

import unicodedata
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.model import DIMENSIONS, DIMENSIONS_BY_TABLE, FACTS, FACTS_BY_TABLE
from starforge.plans.staging_reports import repeated_files
from starforge.plans.star_load import warehouse_row_counts
from starforge.plans.star_repairs import NAMED_DIMENSIONS, erase_applicants, loaded_star, merge_variants, withdraw_files

TABLES = [d.table for d in DIMENSIONS] + [f.table for f in FACTS]


def contents(warehouse) -> dict[str, dict[int, tuple]]:
    """Every table's rows by surrogate key, without load ids."""
    return {t: {r[0]: tuple(r)[1:] for r in warehouse.read(t).drop("load_id").collect()} for t in TABLES}


@pytest.fixture(scope="module")
def postings(spark, data_root):
    """Feed rows, with two of the files delivered again later (a made-up repeat)."""
    rows = spark.read.parquet(str(data_root / "odd" / "postings.parquet"))
    files = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").limit(40).collect()]
    rows = rows.where(F.col("source_file").isin(files))
    again = rows.where(F.col("source_file").isin(files[3:5])).withColumn("source_file", F.concat("source_file", F.lit(".again")))
    return rows.unionByName(again.withColumn("file_modified", F.col("file_modified") + F.expr("INTERVAL 20 DAYS")))


def test_withdrawn_files_never_came(spark, postings):
    warehouse = loaded_star(spark, postings, "test")
    repeated = repeated_files(postings)
    assert repeated.where("source_file LIKE '%.again'").count() == 2
    before = contents(warehouse)
    report = {r.table_name: (r.rows_removed, r.rows_left) for r in withdraw_files(warehouse, repeated).collect()}
    after = contents(warehouse)
    clean = loaded_star(spark, postings.join(repeated, "source_file", "left_anti"), "test")
    counts = {r.table_name: r.row_count for r in warehouse_row_counts(clean).collect()}
    for table in TABLES:
        assert report[table] == (len(before[table]) - len(after[table]), len(after[table])) and len(after[table]) == counts[table]
        assert after[table].items() <= before[table].items()
    assert report["fact_job_applicant"][0] > 0
    assert all(r.rows_removed == 0 for r in withdraw_files(warehouse, repeated).collect())


def test_variants_merge_into_the_first_member(spark, postings):
    def plain(value):
        return value if value is None else unicodedata.normalize("NFC", value).strip().lower()

    warehouse = loaded_star(spark, postings, "test")
    before = contents(warehouse)
    report = {(r.table_name, r.retired_id): (r.surviving_id, r.facts_moved) for r in merge_variants(warehouse).collect()}
    after = contents(warehouse)
    survivors, want = {}, {}
    for spec in NAMED_DIMENSIONS:
        for key in sorted(before[spec.table]):
            name = (spec.table, *map(plain, before[spec.table][key][: len(spec.target_cols)]))
            if survivors.setdefault(name, key) != key:
                want[spec.table, key] = survivors[name]
    moved = Counter()
    for fact in FACTS:
        columns = FACTS_BY_TABLE[fact.table].columns
        assert after[fact.table].keys() == before[fact.table].keys()
        for key, row in before[fact.table].items():
            row = list(row)
            for lookup in fact.lookups:
                at = columns.index(lookup.fact_col)
                if (lookup.dimension, row[at]) in want:
                    moved[lookup.dimension, row[at]] += 1
                    row[at] = want[lookup.dimension, row[at]]
                assert row[at] is None or row[at] in after[lookup.dimension]
            assert after[fact.table][key] == tuple(row)
    assert report == {key: (survivor, moved[key]) for key, survivor in want.items()} and moved
    for table in DIMENSIONS_BY_TABLE:
        assert after[table] == {key: row for key, row in before[table].items() if (table, key) not in want}
    assert merge_variants(warehouse).isEmpty()


def test_erased_names_are_in_no_file(spark, postings):
    warehouse = loaded_star(spark, postings, "test")
    before = contents(warehouse)
    accepted = {r.source_file for r in warehouse.log().where("status = 'complete'").collect()}
    latest, seen = None, {}
    for r in postings.select("source_file", "file_modified", "applicants").collect():
        latest = max(latest or r.file_modified, r.file_modified)
        for a in (r.applicants or []) if r.source_file in accepted else []:
            name = (a and a.firstName, a and a.lastName)
            seen[name] = max(seen.get(name, r.file_modified), r.file_modified)
    days = (latest - sorted(seen.values())[len(seen) // 2]).days
    expired = {name: time for name, time in seen.items() if time < latest - timedelta(days=days) and name != (None, None)}
    facts = Counter(row[FACTS_BY_TABLE["fact_job_applicant"].columns.index("dim_applicant_id")] for row in before["fact_job_applicant"].values())
    want = {key: (expired[row[:2]], facts[key]) for key, row in before["dim_applicant"].items() if row[:2] in expired}
    assert {r.dim_applicant_id: (r.last_seen, r.facts) for r in erase_applicants(warehouse, postings, days).collect()} == want and want
    after = contents(warehouse)
    assert after == {**before, "dim_applicant": {key: (None, None, *row[2:]) if key in want else row for key, row in before["dim_applicant"].items()}}
    for path in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"):
        names = pq.read_table(path, partitioning=None).to_pylist()
        for columns in (("first_name", "last_name"), ("applicants_firstname", "applicants_lastname")):
            assert not {tuple(row.get(c) for c in columns) for row in names} & expired.keys(), path
    assert erase_applicants(warehouse, postings, days).isEmpty()
