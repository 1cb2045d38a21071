"""What the load and the application reports carry through their shuffles, which sets their disk use."""

from __future__ import annotations

from fixtures import B1, B2, T1, T2, postings_df
from starforge.operators import facts
from starforge.plans import applications, star_load
from starforge.plans.star_load import StarLoad
from starforge.sources.tables import read_postings


def test_applications_carry_no_posting_text(spark, monkeypatch):
    carried, lookup = [], facts.lookup_keys

    def spy(rows, *args):
        carried.append(set(rows.columns))
        return lookup(rows, *args)

    monkeypatch.setattr(facts, "lookup_keys", spy)
    StarLoad(postings_df(spark, [("b1", T1, B1), ("b2", T2, B2)])).fact("fact_job_applicant")
    with_names = [columns for columns in carried if "applicants_lastname" in columns]
    assert with_names and not any(columns & {"company", "title", "city"} for columns in with_names)


def test_single_fact_stages_its_own_columns_only(spark, monkeypatch):
    staged, load_fact = [], star_load.load_fact

    def spy(rows, *args):
        staged.append(set(rows.columns))
        return load_fact(rows, *args)

    monkeypatch.setattr(star_load, "load_fact", spy)
    load = StarLoad(postings_df(spark, [("b1", T1, B1), ("b2", T2, B2)]))
    assert load.fact("fact_job_applicant").count() > 0
    assert {"company", "applicants_lastname"} <= staged[0] and not staged[0] & {"adverts_applyurl", "adverts_id", "source_file"}


def test_deduplication_carries_named_attributes_only(spark, sf0001):
    plan = applications.deduplicate_applications(read_postings(spark, sf0001), ["sector"])._jdf.queryExecution().optimizedPlan().toString()
    assert "publicationDateTime" not in plan.split("Relation")[0]


def test_time_to_apply_tells_applications_apart_once(spark, sf0001):
    """Both figures read the numbered copy, not the postings again."""
    files = applications.time_to_apply_by_sector(spark, sf0001).inputFiles()
    assert files and not any("postings.parquet" in name for name in files)
