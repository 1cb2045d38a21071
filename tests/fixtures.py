"""Small invented posting files used across the tests (all names, ids and URLs are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from starforge.model import POSTING_SCHEMA

POSTINGS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + POSTING_SCHEMA.fields
)


def _adv(aid, status, days, pub):
    return {"id": aid, "applyUrl": f"https://jobs.example/{aid}", "status": status, "activeDays": days,
            "publicationDateTime": pub}


def _app(first, last, age, when):
    return {"firstName": first, "lastName": last, "age": age, "applicationDate": when}


B1 = [
    {"id": "j1", "title": "Data Engineer", "company": "Acme", "sector": "Tech", "city": "Lisbon",
     "adverts": _adv("a1", "Active", 10, 1514764800),
     "applicants": [_app("Ana", "Silva", 30, 1514851200), _app("Ana", "Silva", 30, 1514854800),
                    _app("Bo", "Chen", 41, 1514937599)]},
    {"id": "j2", "title": "Analyst", "company": "Acme", "sector": "Finance", "city": "Porto",
     "adverts": _adv("a2", "Inactive", 5, 1230767999),
     "applicants": [_app("Ana", "Silva", 52, 1514937600)]},
    {"id": "j3", "title": "Designer", "company": "Bolt", "sector": "Media", "city": "Faro",
     "adverts": _adv("a3", "Active", 3, 1514764800), "applicants": []},
    {"id": "j4", "title": "Tester", "company": "Core", "sector": None, "city": "Lisbon",
     "adverts": _adv("a4", "Active", 7, 1514764800),
     "applicants": [_app("Cy", None, 25, 1514851200)]},
]

B2 = [
    {"id": "j1", "title": "Data Engineer", "company": "Acme", "sector": "Tech", "city": "Lisbon",
     "adverts": _adv("a1", "Deleted", 12, 1514764800),
     "applicants": [_app("Bo", "Chen", 41, 1514937599), _app("Di", "Park", 28, 1515024000)]},
    {"id": "j4", "title": "Tester", "company": "Core", "sector": None, "city": "Lisbon",
     "adverts": _adv("a4", "Active", 7, 1514764800),
     "applicants": [_app("Cy", None, 25, 1514851200)]},
]


def postings_rows(files):
    """``files``: list of (source_file, file_modified, records) -> rows of the postings table."""
    rows = []
    for source, modified, records in files:
        for i, r in enumerate(records):
            rows.append((source, modified, i, r["id"], r["title"], r["company"], r["sector"], r["city"],
                         r["adverts"], r["applicants"]))
    return rows


def postings_df(spark, files):
    return spark.createDataFrame(postings_rows(files), POSTINGS_TABLE_SCHEMA)


T1 = dt.datetime(2018, 1, 5, 10, 0, 0)
T2 = dt.datetime(2018, 1, 6, 10, 0, 0)
