"""The calendar's checkpoints and the edge cases of raw landing bodies (all bodies made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, epoch_to_date
from starforge.operators.calendar import build_dim_date
from starforge.operators.flatten import flatten_postings

CHECKPOINTS = [
    (1, dt.date(2009, 1, 1), 5, 1, 1, 1, 1, 2009),
    (4, dt.date(2009, 1, 4), 1, 4, 4, 1, 1, 2009),
    (368, dt.date(2010, 1, 3), 1, 3, 3, 53, 1, 2010),
    (1155, dt.date(2012, 2, 29), 4, 29, 60, 9, 2, 2012),
    (1461, dt.date(2012, 12, 31), 2, 31, 366, 1, 12, 2012),
    (10950, dt.date(2038, 12, 24), 6, 24, 358, 51, 12, 2038),
]


def test_calendar_checkpoints_in_another_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cal = build_dim_date(spark)
        assert cal.count() == 10950
        got = {r[0]: tuple(r) for r in cal.drop("insert_date").where(
            F.col("dim_date_id").isin([c[0] for c in CHECKPOINTS])).collect()}
        assert [got[c[0]] for c in CHECKPOINTS] == CHECKPOINTS
        keys = spark.createDataFrame([(1514764800,), (1230767999,), (1514764800000,), (-1,), (None,)], "t bigint")
        assert [tuple(r) for r in keys.select(date_key("t"), epoch_to_date("t")).collect()] == [
            (3288, dt.date(2018, 1, 1)), (None, dt.date(2008, 12, 31)), (None, None),
            (None, dt.date(1969, 12, 31)), (None, None),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


BODIES = {
    "landing/jobs/ok.json": ('[{"id":"j1","company":"Acme","adverts":{"id":"a1","activeDays":"12"},'
                             '"applicants":[{"firstName":"Ana","age":"30"},null]}]', "loaded"),
    "landing/jobs/one.json": ('{"id":"j2","extra":{"salary":1},"applicants":[]}', "loaded"),
    "landing/jobs/empty-array.json": ("[]", "loaded"),
    "landing/jobs/overflow.json": ('[{"id":"j3","applicants":[{"age":3000000000}]}]', "rejected"),
    "landing/jobs/word.json": ('[{"id":"j4","adverts":{"activeDays":"thirty"}}]', "rejected"),
    "landing/jobs/status.json": ('[{"id":"j5","adverts":{"status":"Suspended"}}]', "rejected"),
    "landing/jobs/truncated.json": ('[{"id":"j6","title":"Tes', "rejected"),
    "landing/jobs/lines.json": ('{"id":"j7"}\n{"id":"j8"}', "rejected"),
    "landing/jobs/_SUCCESS-1": ("", "skipped"),
    "landing/jobs/.part.json.tmp": ('[{"id":"j9"}]', "skipped"),
    "landing/jobs/rejected/old.json": ('[{"id":"j10"}]', "skipped"),
    "landing/jobs/zero.json": ("", "skipped"),
}
REASONS = {"overflow.json": "bad_value", "word.json": "bad_value", "status.json": "too_long",
           "truncated.json": "not_json", "lines.json": "not_json"}
