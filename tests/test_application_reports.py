"""Application and advert reports checked against plain-Python versions on the odd rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from starforge.operators.sequence import with_earlier
from starforge.plans import advert_outcomes, anonymous_figures, applications, histories

EPOCH = dt.datetime(1970, 1, 1)
CLOSED = {"Inactive", "Deleted", "Expired"}


def _day(seconds):
    if seconds is None or not -62135596800 <= seconds <= 253402300799:
        return None
    return (EPOCH + dt.timedelta(seconds=seconds)).date()


def _in_calendar(day):
    return day is not None and dt.date(2009, 1, 1) <= day <= dt.date(2038, 12, 24)


def _month(day):
    return day and day.replace(day=1)


def _band(age):
    if age is None:
        return "unknown"
    if not 14 <= age <= 100:
        return "invalid"
    return "under_20" if age < 20 else "60_plus" if age >= 60 else f"{age // 10}0_{age // 10}9"


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def records(spark, odd):
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{odd}/postings.parquet").collect()]
    return sorted(rows, key=lambda r: (r["file_modified"], r["source_file"], r["record_no"]))


@pytest.fixture(scope="module")
def every(records):
    """All distinct applications, each with the values of the last record that holds it."""
    found = {}
    for r in records:
        ages = collections.defaultdict(list)
        for a in r["applicants"] or [] if r["id"] is not None else []:
            if a is not None:
                ages[(r["id"], a["firstName"], a["lastName"], a["applicationDate"])].append(a["age"])
        for key, known in ages.items():
            age = min((x for x in known if x is not None), default=None)
            found[key] = {**r, "name": key[1:3], "time": key[3], "day": _day(key[3]), "age": age}
    return list(found.values())


@pytest.fixture(scope="module")
def dated(every):
    return [a for a in every if _in_calendar(a["day"])]


@pytest.fixture(scope="module")
def adverts(records):
    """The records of each advert in delivery order."""
    found = collections.defaultdict(list)
    for r in records:
        if r["adverts"] is not None and r["adverts"]["id"] is not None:
            found[r["adverts"]["id"]].append(r)
    return found


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _counted(keys):
    return collections.Counter((*key, n) for key, n in collections.Counter(keys).items())


def test_counts_by_place_time_and_age(spark, odd, dated):
    weeks = _counted((a["city"], a["day"].year, a["day"].isocalendar()[1]) for a in dated)
    assert _rows(applications.applications_by_city_week(spark, odd)) == weeks
    bands = _counted((a["sector"], _band(a["age"])) for a in dated)
    assert _rows(applications.applicant_age_bands_by_sector(spark, odd)) == bands
    levels = [(2, a["sector"], a["city"]) for a in dated] + [(1, a["sector"], None) for a in dated] + [(0, None, None) for a in dated]
    assert _rows(applications.applications_rollup_sector_city(spark, odd)) == _counted(levels)
    hours = collections.Counter((a["day"].isoweekday() % 7 + 1, a["time"] % 86400 // 3600) for a in dated)
    got = {(r[0], r[1]): (r[2], r[3]) for r in applications.weekday_hour_profile(spark, odd).collect()}
    assert got == {key: (n, pytest.approx(n / len(dated))) for key, n in hours.items()}


def test_counts_by_company(spark, odd, dated):
    people, counts = collections.defaultdict(set), collections.Counter()
    for a in dated:
        people[(a["company"], _month(a["day"]))].add(a["name"])
        counts[(a["company"], _month(a["day"]))] += 1
    want = collections.Counter((*key, n, len(people[key])) for key, n in counts.items())
    assert _rows(applications.applications_by_company_month(spark, odd)) == want
    totals = collections.Counter(a["company"] for a in dated if a["company"] is not None)
    top = sorted(totals.items(), key=lambda c: (-c[1], c[0].encode()))[:10]
    got = applications.top_companies_by_applications(spark, odd).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(i, *c) for i, c in enumerate(top, start=1)]


def test_days_to_apply(spark, odd, dated):
    days = collections.defaultdict(list)
    for a in dated:
        published = (a["adverts"] or {}).get("publicationDateTime")
        if published is not None and 0 <= published <= a["time"] <= 99_999_999_999:
            days[a["sector"]].append((a["time"] - published) / 86400)
    want = {s: (len(v), pytest.approx(sorted(v)[math.ceil(len(v) / 2) - 1]), pytest.approx(sum(v) / len(v))) for s, v in days.items()}
    assert {r[0]: tuple(r)[1:] for r in applications.time_to_apply_by_sector(spark, odd).collect()} == want


def test_repeat_applicants(spark, odd, records):
    ids, companies = collections.defaultdict(set), collections.defaultdict(set)
    for r in records:
        for a in r["applicants"] or [] if r["id"] is not None else []:
            if a is not None and a["firstName"] is not None and a["lastName"] is not None:
                name = (a["firstName"], a["lastName"])
                ids[name].add(r["id"])
                companies[name] |= {r["company"]} - {None}
    want = collections.Counter((*name, len(i), len(companies[name])) for name, i in ids.items() if len(i) >= 3)
    assert _rows(applications.repeat_applicants(spark, odd)) == want


def _applied(rows):
    return {(a["firstName"], a["lastName"], a["applicationDate"]) for r in rows for a in r["applicants"] or [] if a is not None}


def test_adverts_by_applicants_and_status(spark, odd, adverts):
    assert _rows(applications.applicants_per_advert_histogram(spark, odd)) == _counted((len(_applied(rows)),) for rows in adverts.values())
    days = collections.defaultdict(list)
    for rows in adverts.values():
        last = rows[-1]["adverts"]
        if _in_calendar(_day(last["publicationDateTime"])):
            days[(last["status"], _month(_day(last["publicationDateTime"])))].append(last["activeDays"])
    want = {}
    for key, values in days.items():
        known = [v for v in values if v is not None]
        want[key] = (len(values), pytest.approx(sum(known) / len(known)) if known else None)
    assert {(r[0], r[1]): (r[2], r[3]) for r in applications.adverts_by_status_month(spark, odd).collect()} == want


def _lifetime(rows):
    published = _day(rows[0]["adverts"]["publicationDateTime"])
    closed = next((r["file_modified"] for r in rows if r["adverts"]["status"] in CLOSED), None)
    return published, closed, (closed.date() - published).days if closed and published else None


def test_lifetime_and_survival(spark, odd, adverts):
    assert _rows(histories.advert_lifetime(spark, odd)) == collections.Counter((a, *_lifetime(rows)) for a, rows in adverts.items())
    ends = collections.defaultdict(list)
    for rows in adverts.values():
        published, closed, days = _lifetime(rows)
        if published is not None:
            days = days if closed else (rows[-1]["file_modified"].date() - published).days
            if days >= 0:
                ends[rows[-1]["sector"]].append((days, closed is not None))
    want = {}
    for sector, seen in ends.items():
        survival = 1.0
        for day in sorted({d for d, closed in seen if closed}):
            at_risk, closed = sum(d >= day for d, _ in seen), seen.count((day, True))
            survival *= 1 - closed / at_risk
            want[(sector, day)] = (at_risk, closed, pytest.approx(survival))
    got = advert_outcomes.advert_survival_by_sector(spark, odd).collect()
    assert want and {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_applications_after_closing(spark, odd, adverts):
    want = collections.Counter()
    for advert, rows in adverts.items():
        times = [t for *_, t in _applied(rows) if _in_calendar(_day(t))]
        late = []
        for at in (EPOCH + dt.timedelta(seconds=t) for t in times):
            known = [r["adverts"]["status"] for r in rows if r["file_modified"] <= at]
            if known and known[-1] in CLOSED:
                late.append(at)
        if late:
            want[(advert, len(times), len(late), min(late), max(late))] += 1
    assert _rows(advert_outcomes.applications_after_closing(spark, odd)) == want


def test_anonymous_figures(spark, odd, every):
    want, left = collections.Counter(), every
    values = [lambda a: _month(a["day"]), lambda a: a["sector"], lambda a: a["city"], lambda a: _band(a["age"])]
    for level, used in enumerate([(0, 1, 2, 3), (0, 1, 3), (0, 1), (0,)], start=1):
        groups = collections.defaultdict(list)
        for a in left:
            groups[tuple(v(a) if i in used else None for i, v in enumerate(values))].append(a)
        left = []
        for key, members in groups.items():
            people = len({a["name"] for a in members})
            if people >= 5:
                want[(level, *key, people, len(members))] += 1
            else:
                left += members
    assert _rows(anonymous_figures.publish_anonymous_applications(spark, odd)) == want


@pytest.mark.parametrize("backwards", [False, True])
def test_earlier_rows_across_tasks(spark, backwards):
    """A frequent key spans several tasks, some of them without a row that counts."""
    rows = [("hot", i, i % 700 == 3) for i in range(3000)] + [(None, i, i == 1) for i in range(4)] + [("one", 0, True)]
    df = spark.createDataFrame(rows, "k string, i int, counts boolean").repartition(5)
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = _rows(with_earlier(df, ["k"], ["i"], ["i"], among=df["counts"], backwards=backwards))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    want, last = collections.Counter(), {}
    for k, i, counts in reversed(rows) if backwards else rows:
        want[(k, i, counts, last.get(k), k in last)] += 1
        if counts:
            last[k] = i
    assert got == want
