"""Plan checks: core jobs stay in the JVM, filters reach the scan, and no window is global."""

from __future__ import annotations

import pytest

from starforge.plans import applications, histories, staging_reports

JOBS = [
    staging_reports.flatten_postings,
    staging_reports.epoch_anomalies,
    applications.dedup_applications,
    applications.applications_by_company_month,
    applications.applications_rollup_sector_city,
    histories.upsert_current_adverts,
    histories.advert_lifetime,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan
    assert "FileScan parquet" in plan or "Scan parquet" in plan


def test_filters_and_pruning_reach_the_scan(spark, sf0001):
    df = applications.dedup_applications(spark, sf0001)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "PushedFilters: [IsNotNull(id)" in text
    assert "adverts:struct<publicationDateTime:bigint>" in text
