"""Open adverts per day and members that repeat earlier ones, against plain-Python versions on odd rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.model import DIMENSIONS
from starforge.plans import applications, star_reports
from starforge.plans.star_load import StarLoad


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_open_adverts_by_day(spark, odd):
    latest = {}
    for r in spark.read.parquet(f"{odd}/postings.parquet").orderBy("file_modified", "source_file", "record_no").collect():
        if r.adverts and r.adverts.id is not None:
            latest[r.adverts.id] = (r.sector, r.adverts.publicationDateTime, r.adverts.activeDays)
    want, start, end = Counter(), dt.date(2009, 1, 1).toordinal(), dt.date(2038, 12, 24).toordinal()
    for sector, published, days in latest.values():
        if published is not None and days is not None:
            first = published // 86400 + dt.date(1970, 1, 1).toordinal()
            for day in range(max(first, start), min(first + days - 1, end) + 1):
                want[dt.date.fromordinal(day), sector] += 1
    rows = applications.open_adverts_by_day(spark, odd).collect()
    assert {(r.day, r.sector): r.open_adverts for r in rows} == want and len(rows) == len(want)


def test_dimension_member_churn(spark, odd):
    load = StarLoad(spark.read.parquet(f"{odd}/postings.parquet"))
    load.compute_dimensions([d.table for d in DIMENSIONS])
    months = {r.load_id: r.file_modified.date().replace(day=1) for r in load.batches.collect()}
    added, variants = Counter(), Counter()
    for d in DIMENSIONS:
        seen = set()
        for r in load.full_dimension(d.table).orderBy(F.col("load_id"), d.id_col).collect():
            key = d.name, months[r.load_id]
            parts = [r[c] for c in d.target_cols]
            added[key] += 1
            if None not in parts:
                form = tuple(unicodedata.normalize("NFC", p).strip().lower() for p in parts)
                variants[key] += form in seen
                seen.add(form)
    got = {(r.dimension, r.month): (r.members_added, r.variant_members) for r in star_reports.dimension_member_churn(spark, odd).collect()}
    assert got == {key: (n, variants[key]) for key, n in added.items()} and any(variants.values())
