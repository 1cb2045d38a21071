"""The set-based star load against the invented two-batch fixture and the file-by-file model."""

from __future__ import annotations

import pytest

import loop_model
from fixtures import B1, B2, T1, T2, postings_df
from starforge.model import DIMENSIONS, FACTS
from starforge.plans.star_load import StarLoad

COUNT_ORDER = ["tbl_stg_dump_file", "dim_company", "dim_job", "dim_status", "dim_location", "dim_advert",
               "dim_applicant", "fact_job_advert", "fact_job_applicant"]


def _counts(load):
    got = {r["table_name"]: r["row_count"] for r in load.row_counts().collect()}
    assert got["dim_date"] == 10950
    return [got[t] for t in COUNT_ORDER]


@pytest.mark.parametrize(
    "files, options, expected",
    [
        ([("b1", T1, B1)], {}, [5, 3, 3, 2, 2, 3, 3, 3, 4]),
        ([("b1", T1, B1), ("b2", T2, B2)], {}, [3, 4, 3, 3, 2, 3, 5, 5, 7]),
        ([("b1", T1, B1), ("b1-again", T2, B1)], {}, [5, 4, 3, 2, 2, 3, 4, 6, 8]),
        ([("b1", T1, B1), ("b2", T2, B2)], {"null_safe": True}, [3, 3, 3, 3, 2, 3, 4, 5, 7]),
        ([("b1", T1, B1)], {"keep_empty": True}, [6, 4, 4, 2, 3, 4, 3, 4, 4]),
    ],
)
def test_fixture_counts(spark, files, options, expected):
    load = StarLoad(postings_df(spark, files), **options)
    assert _counts(load) == expected


def test_fixture_members_and_facts(spark):
    load = StarLoad(postings_df(spark, [("b1", T1, B1), ("b2", T2, B2)]))
    company = [tuple(r) for r in load.table("dim_company").orderBy("dim_company_id")
               .select("dim_company_id", "company_name", "company_sector", "load_id").collect()]
    assert company == [(1, "Acme", "Finance", 1), (2, "Acme", "Tech", 1), (3, "Core", None, 1), (4, "Core", None, 2)]
    status = [tuple(r) for r in load.table("dim_status").orderBy("dim_status_id").select("status").collect()]
    assert status == [("Active",), ("Inactive",), ("Deleted",)]
    advert = sorted(tuple(r) for r in load.table("fact_job_advert").select(
        "load_id", "dim_advert_id", "dim_company_id", "dim_job_id", "dim_status_id", "dim_location_id",
        "publication_date_id", "active_days").collect())
    assert advert == sorted([
        (1, 1, 2, 1, 1, 1, 3288, 10), (1, 2, 1, 2, 2, 2, None, 5), (1, 3, None, 3, 1, 1, 3288, 7),
        (2, 1, 2, 1, 3, 1, 3288, 12), (2, 3, None, 3, 1, 1, 3288, 7),
    ], key=lambda t: tuple((x is None, x or 0) for x in t))
    applicant = sorted((tuple(r) for r in load.table("fact_job_applicant").select(
        "load_id", "dim_company_id", "dim_job_id", "dim_location_id", "application_date_id", "dim_applicant_id",
        "age").collect()), key=lambda t: tuple((x is None, x or 0) for x in t))
    assert applicant == sorted([
        (1, 1, 2, 2, 3290, 1, 52), (1, 2, 1, 1, 3289, 1, 30), (1, 2, 1, 1, 3289, 2, 41),
        (1, None, 3, 1, 3289, None, 25), (2, 2, 1, 1, 3289, 2, 41), (2, 2, 1, 1, 3291, 5, 28),
        (2, None, 3, 1, 3289, None, 25),
    ], key=lambda t: tuple((x is None, x or 0) for x in t))
    ids = [r[0] for r in load.table("fact_job_applicant").orderBy("fact_job_applicant_id")
           .select("fact_job_applicant_id").collect()]
    assert ids == list(range(1, 8))


def _nulls_last(t):
    return tuple((x is None, "" if x is None else x) for x in t)


def _compare_with_model(spark, postings, **options):
    rows = [r.asDict(recursive=True) for r in postings.collect()]
    model = loop_model.run(loop_model.records_from_rows(rows), **options)
    load = StarLoad(postings, **options)
    for d in DIMENSIONS:
        got = sorted(
            (r[0], tuple(r[1:-1]), r[-1])
            for r in load.table(d.table).select(d.id_col, *d.target_cols, "load_id").collect()
        )
        assert got == sorted(model["dims"][d.table]), d.table
    for f in FACTS:
        got = sorted((r[0], tuple(r[1:-1]), r[-1]) for r in load.table(f.table).select(f.id_col, *f.columns, "load_id").collect())
        assert got == sorted(model["facts"][f.table], key=lambda t: t[0]), f.table
    staged = sorted((tuple(r) for r in load.staging_table().collect()), key=_nulls_last)
    expect = sorted((tuple(r[c] for c in load.staging_table().columns) for r in model["staging"]), key=_nulls_last)
    assert staged == expect


def test_sf0001_matches_file_by_file_model(spark, sf0001):
    _compare_with_model(spark, spark.read.parquet(f"{sf0001}/postings.parquet"))


def test_odd_rows_match_file_by_file_model(spark, data_root):
    _compare_with_model(spark, spark.read.parquet(str(data_root / "odd" / "postings.parquet")))


def test_null_safe_and_keep_empty_match_model(spark, sf0001):
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    _compare_with_model(spark, postings, null_safe=True)
    _compare_with_model(spark, postings, keep_empty=True)


def test_keys_do_not_depend_on_partitioning(spark, sf0001):
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    a = StarLoad(postings, num_partitions=3).table("dim_applicant").select("dim_applicant_id", "first_name", "last_name")
    b = StarLoad(postings.repartition(7), num_partitions=11).table("dim_applicant").select(
        "dim_applicant_id", "first_name", "last_name")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
