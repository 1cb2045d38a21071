"""Reports checked against plain-Python versions on the odd-rows copy (NULLs, repeats, hot keys)."""

from __future__ import annotations

import collections
import datetime as dt
import json
import unicodedata
from functools import reduce

import pytest
from pyspark.sql import functions as F

from starforge.plans import entities, histories, learning, sketches, staging_reports

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def records(spark, odd):
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{odd}/postings.parquet").collect()]
    return sorted(rows, key=lambda r: (r["file_modified"], r["source_file"], r["record_no"]))


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_snapshot_merged_file_by_file_equals_one_pass(spark, sf0001):
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    files = [r[0] for r in postings.select("source_file").distinct().collect()]
    one_pass = histories.current_adverts_table(histories.current_adverts_state(postings))
    states = [histories.current_adverts_state(postings.where(F.col("source_file") == f)) for f in files]
    folded = reduce(histories.merge_current_adverts, states)
    assert _set(histories.current_adverts_table(folded)) == _set(one_pass)
    snap = histories.posting_snapshot_table(histories.posting_snapshot_state(postings))
    parts = [histories.posting_snapshot_state(postings.where(F.col("source_file") == f)) for f in files]
    assert _set(histories.posting_snapshot_table(reduce(histories.merge_posting_snapshot, parts))) == _set(snap)


def test_advert_status_history(spark, odd, records):
    runs = collections.defaultdict(list)
    for r in records:
        ad = r["adverts"]
        if ad is None or ad["id"] is None:
            continue
        seq = runs[ad["id"]]
        if not seq or seq[-1][0] != ad["status"]:
            seq.append((ad["status"], r["file_modified"]))
    want = set()
    for advert, seq in runs.items():
        for i, (status, start) in enumerate(seq):
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            want.add((advert, status, start, nxt, i + 1 == len(seq)))
    assert _set(histories.advert_status_history(spark, odd)) == want


def test_posting_change_feed(spark, odd, records):
    last, want = {}, set()
    for r in records:
        if r["id"] is None:
            continue
        ad = r["adverts"] or {}
        cur = (ad.get("status"), ad.get("activeDays"), len(r["applicants"] or []))
        if r["id"] in last:
            prev = last[r["id"]]
            want.add((r["id"], r["source_file"], r["record_no"], cur[0] != prev[0], cur[1] != prev[1], cur[2] - prev[2]))
        last[r["id"]] = cur
    assert _set(histories.posting_change_feed(spark, odd)) == want


def test_applicant_sessions(spark, odd, records):
    apps = collections.defaultdict(set)
    for r in records:
        if r["id"] is None:
            continue
        for a in r["applicants"] or []:
            if a is None or a["firstName"] is None or a["lastName"] is None:
                continue
            t = a["applicationDate"]
            if t is not None and 0 <= t <= 99_999_999_999:
                apps[(a["firstName"], a["lastName"])].add((t, r["id"]))
    want = set()
    for name, items in apps.items():
        times = [t for t, _ in sorted(items)]
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > 3600:
                want.add((*name, EPOCH + dt.timedelta(seconds=start), EPOCH + dt.timedelta(seconds=prev), n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((*name, EPOCH + dt.timedelta(seconds=start), EPOCH + dt.timedelta(seconds=prev), n))
    assert _set(histories.applicant_sessions(spark, odd)) == want


def test_company_sector_history(spark, odd, records):
    pairs, latest = {}, {}
    for r in records:
        if r["company"] is None or r["sector"] is None:
            continue
        key = (r["company"], r["sector"])
        first, last_seen, n = pairs.get(key, (r["file_modified"], r["file_modified"], 0))
        pairs[key] = (min(first, r["file_modified"]), max(last_seen, r["file_modified"]), n + 1)
        latest[r["company"]] = r["sector"]
    want = {(c, s, f, l, n, latest[c] == s) for (c, s), (f, l, n) in pairs.items()}
    assert _set(histories.company_sector_history(spark, odd)) == want


def _norm(v):
    return unicodedata.normalize("NFC", v).strip().lower()


def test_text_variant_groups(spark, odd, records):
    groups = collections.defaultdict(lambda: [set(), 0])
    for r in records:
        for col in ("company", "city"):
            if r[col] is not None:
                g = groups[(col, _norm(r[col]))]
                g[0].add(r[col])
                g[1] += 1
    want = {(c, n, len(v), k) for (c, n), (v, k) in groups.items() if len(v) >= 2}
    assert _set(staging_reports.text_variant_groups(spark, odd)) == want


def test_company_aliases(spark, odd, records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_norm, by_host = {}, {}
    for r in records:
        c = r["company"]
        if c is None:
            continue
        parent.setdefault(c, c)
        by_norm.setdefault(_norm(c), c)
        union(c, by_norm[_norm(c)])
        url = (r["adverts"] or {}).get("applyUrl")
        if url and "://" in url:
            host = url.split("://", 1)[1]
            for sep in "/?":
                host = host.split(sep, 1)[0]
            if host:
                by_host.setdefault(host.lower(), c)
                union(c, by_host[host.lower()])
    roots = {c: find(c) for c in parent}
    sizes = collections.Counter(roots.values())
    want = {(c, root, sizes[root]) for c, root in roots.items()}
    assert _set(entities.resolve_company_aliases(spark, odd)) == want


def test_sketches_within_bounds(spark, odd, records):
    names = collections.defaultdict(set)
    elements = collections.Counter()
    cities = collections.Counter()
    for r in records:
        for a in r["applicants"] or []:
            if a is None:
                continue
            cities[r["city"]] += 1
            if r["company"] is not None and (a["firstName"] is not None or a["lastName"] is not None):
                names[r["company"]].add((a["firstName"], a["lastName"]))
                elements[r["company"]] += 1
    for company, est, n in sketches.approx_distinct_applicants_by_company(spark, odd).collect():
        exact = len(names[company])
        assert n == elements[company]
        assert (est == exact) if exact < 100 else abs(est - exact) <= 0.05 * exact
    total = sum(cities.values())
    got = {c: n for c, n in sketches.approx_top_cities(spark, odd).collect()}
    for city, n in cities.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - cities[city]) <= 0.005 * total


def test_learned_fill_ins_meet_quality_laws(spark, odd, records):
    counts = collections.defaultdict(collections.Counter)
    for r in records:
        if r["sector"] is not None and r["company"] is not None:
            counts[r["company"]][r["sector"]] += 1
    got = {(s, n): p for s, n, p in learning.impute_missing_sector(spark, odd).collect()}
    checked = hits = 0
    for r in records:
        if r["sector"] is None and r["company"] is not None and r["company"] in counts:
            checked += 1
            best = min(counts[r["company"]].items(), key=lambda kv: (-kv[1], kv[0]))[0]
            hits += got.get((r["source_file"], r["record_no"])) == best
    assert checked == 0 or hits >= 0.9 * checked
    scored = learning.predict_applicant_count(spark, odd).collect()
    actual = sorted(r["actual"] for r in scored)
    median = actual[(len(actual) - 1) // 2]
    model = sum(abs(r["predicted"] - r["actual"]) for r in scored)
    assert all(r["predicted"] >= 0 for r in scored)
    assert model <= sum(abs(median - a) for a in actual)


def _classify(path, body):
    rest = path[len("landing/jobs/"):] if path.startswith("landing/jobs/") else None
    if not body or rest is None or "/" in rest or any(s.startswith(("_", ".")) for s in path.split("/")):
        return "skipped"
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json"
    recs = doc if isinstance(doc, list) else [doc]
    if not isinstance(doc, (list, dict)) or not all(isinstance(x, dict) for x in recs):
        return "not_json"

    def bad_int(v, bits):
        if v is None:
            return False
        if isinstance(v, bool) or not isinstance(v, (int, str)):
            return True
        try:
            n = int(str(v).strip())
        except ValueError:
            return True
        return not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1)

    limits = {"id": 36, "title": 255, "company": 255, "sector": 255, "city": 255}
    long_ = bad = False
    for rec in recs:
        ad = rec.get("adverts") or {}
        bad |= bad_int(ad.get("activeDays"), 32) or bad_int(ad.get("publicationDateTime"), 64)
        texts = [(rec.get(k), n) for k, n in limits.items()]
        texts += [(ad.get("id"), 36), (ad.get("status"), 8), (ad.get("applyUrl"), 2500)]
        for a in rec.get("applicants") or []:
            if a is None:
                continue
            bad |= bad_int(a.get("age"), 32) or bad_int(a.get("applicationDate"), 64)
            texts += [(a.get("firstName"), 255), (a.get("lastName"), 255)]
        long_ |= any(isinstance(t, str) and len(t) > n for t, n in texts)
    return "bad_value" if bad else "too_long" if long_ else "loaded"
