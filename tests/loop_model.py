"""A plain-Python, file-by-file model of the star load, used as the brute-force check.

It follows the load literally: for each file in order, flatten, reject on over-long text,
replace staging, append unmatched natural keys to each dimension (SQL equality: a NULL never
matches), then look keys up and append the batch's distinct fact rows.
"""

from __future__ import annotations

import datetime as dt

LENGTHS = {
    "id": 36, "title": 255, "company": 255, "sector": 255, "city": 255,
    "adverts_applyurl": 2500, "adverts_id": 36, "adverts_status": 8,
    "applicants_firstname": 255, "applicants_lastname": 255,
}
DIMS = [
    ("dim_company", ("company", "sector")),
    ("dim_job", ("id", "title")),
    ("dim_status", ("adverts_status",)),
    ("dim_location", ("city",)),
    ("dim_advert", ("adverts_id", "adverts_applyurl")),
    ("dim_applicant", ("applicants_firstname", "applicants_lastname")),
]
CAL_START = dt.date(2009, 1, 1)
CAL_DAYS = 10950


def _nk(values):
    return tuple((1, "") if v is None else (0, v) for v in values)


def date_key(seconds):
    if seconds is None:
        return None
    day = seconds // 86400
    k = day - (CAL_START - dt.date(1970, 1, 1)).days + 1
    return k if 1 <= k <= CAL_DAYS else None


def flatten(record, keep_empty=False):
    adverts = record.get("adverts") or {}
    base = {
        "id": record.get("id"), "title": record.get("title"), "company": record.get("company"),
        "sector": record.get("sector"), "city": record.get("city"),
        "adverts_activedays": adverts.get("activeDays"), "adverts_applyurl": adverts.get("applyUrl"),
        "adverts_id": adverts.get("id"), "adverts_publicationdatetime": adverts.get("publicationDateTime"),
        "adverts_status": adverts.get("status"),
    }
    apps = record.get("applicants")
    rows = []
    if not apps:
        if keep_empty:
            rows.append(dict(base, element_no=None, applicants_age=None, applicants_applicationdate=None,
                             applicants_firstname=None, applicants_lastname=None))
        return rows
    for i, a in enumerate(apps):
        a = a or {}
        rows.append(dict(base, element_no=i, applicants_age=a.get("age"),
                         applicants_applicationdate=a.get("applicationDate"),
                         applicants_firstname=a.get("firstName"), applicants_lastname=a.get("lastName")))
    return rows


def run(files, keep_empty=False, null_safe=False):
    """``files``: list of (source_file, file_modified, [records]) in any order."""
    files = sorted(files, key=lambda f: (f[1], f[0]))
    dims = {name: [] for name, _ in DIMS}  # list of (id, key tuple, load_id)
    index = {name: {} for name, _ in DIMS}  # key tuple -> id, for keys that can match
    facts = {"fact_job_advert": [], "fact_job_applicant": []}
    staging_table = []
    history = []
    for load_id, (source, _modified, records) in enumerate(files, start=1):
        staging = [r for rec in records for r in flatten(rec, keep_empty)]
        bad = any(r[c] is not None and len(r[c]) > n for r in staging for c, n in LENGTHS.items())
        history.append((source, load_id, not bad))
        if bad:
            continue
        staging_table = staging
        for name, cols in DIMS:
            rows = [r for r in staging if name != "dim_applicant" or r["element_no"] is not None]
            keys = {tuple(r[c] for c in cols) for r in rows}
            existing = dims[name]
            new = []
            for k in keys:
                if k not in index[name]:
                    new.append(k)
            start = max((m[0] for m in existing), default=0)
            for i, k in enumerate(sorted(new, key=_nk), start=1):
                existing.append((start + i, k, load_id))
                if null_safe or None not in k:
                    index[name][k] = start + i

        def lookup(name, key):
            if not null_safe and None in key:
                return None
            return index[name].get(key)

        adv = set()
        app = set()
        for r in staging:
            adv.add((
                lookup("dim_advert", (r["adverts_id"], r["adverts_applyurl"])),
                lookup("dim_company", (r["company"], r["sector"])),
                lookup("dim_job", (r["id"], r["title"])),
                lookup("dim_status", (r["adverts_status"],)),
                lookup("dim_location", (r["city"],)),
                date_key(r["adverts_publicationdatetime"]),
                r["adverts_activedays"],
            ))
            if r["element_no"] is None:
                continue
            app.add((
                lookup("dim_company", (r["company"], r["sector"])),
                lookup("dim_job", (r["id"], r["title"])),
                lookup("dim_location", (r["city"],)),
                date_key(r["applicants_applicationdate"]),
                lookup("dim_applicant", (r["applicants_firstname"], r["applicants_lastname"])),
                r["applicants_age"],
            ))
        for table, rows in (("fact_job_advert", adv), ("fact_job_applicant", app)):
            start = max((f[0] for f in facts[table]), default=0)
            for i, row in enumerate(sorted(rows, key=_nk), start=1):
                facts[table].append((start + i, row, load_id))
    return {"dims": dims, "facts": facts, "staging": staging_table, "history": history}


def records_from_rows(rows):
    """Group postings rows (dicts) into the ``files`` argument of :func:`run`."""
    by_file = {}
    for r in rows:
        f = by_file.setdefault(r["source_file"], [r["file_modified"], []])
        f[1].append((r["record_no"], r))
    out = []
    for source, (modified, recs) in by_file.items():
        recs.sort(key=lambda x: x[0])
        out.append((source, modified, [_record(r) for _, r in recs]))
    return out


def _record(row):
    adverts = row["adverts"]
    apps = row["applicants"]
    return {
        "id": row["id"], "title": row["title"], "company": row["company"], "sector": row["sector"],
        "city": row["city"],
        "adverts": None if adverts is None else dict(adverts),
        "applicants": None if apps is None else [None if a is None else dict(a) for a in apps],
    }
