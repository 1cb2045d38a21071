"""Companies that share applicant names, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from starforge.operators.overlaps import _across, overlap_components
from starforge.plans.entities import company_talent_clusters


def plain_components(sets: dict[str, set], least: int) -> dict[str, str]:
    component = {s: s for s in sets}

    def root(s):
        while component[s] != s:
            s = component[s]
        return s

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= least:
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {s: root(s) for s in sets}


def compare(spark, sets: dict[str, set], least: int):
    rows = [(s, m) for s, members in sets.items() for m in members for _ in range(2)] + [(None, 1), ("lone", None)]
    members = spark.createDataFrame(rows, "set string, member long")
    every = spark.createDataFrame([(s,) for s in [*sets, "lone", None]], "set string")
    got = {r["set"]: r.component for r in overlap_components(every, members, least).collect()}
    assert got == {**plain_components(sets, least), "lone": "lone"}


def test_sparse_and_dense_overlaps(spark):
    rng = random.Random(11)
    # Many sets share up to four frequent members, a few share five, and chains link some of them.
    sets = {f"s{k}": set(rng.sample(range(12), rng.randint(0, 4))) | set(rng.sample(range(100, 400), rng.randint(0, 12))) for k in range(150)}
    for k in range(0, 40, 2):
        sets[f"s{k + 1}"] |= set(rng.sample(sorted(sets[f"s{k}"]), min(5, len(sets[f"s{k}"]))))
    compare(spark, sets, 5)
    compare(spark, {"a": {1}, "b": {1}, "c": {2}}, 1)


def test_members_of_all_sets_make_no_pairs(spark):
    rows = [(f"s{k:03}", f"s{k:03}", m) for k in range(300) for m in [*range(1000, 1004), k]]
    held = spark.createDataFrame(rows, "set string, component string, member long")
    assert _across(held, 5).isEmpty()
    plan = _across(held, 5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan


def test_clusters_of_the_odd_rows(spark, data_root):
    folder = str(data_root / "odd")
    names = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/postings.parquet").select("company", "applicants").collect():
        if r.company is not None:
            names[r.company] |= {(a.firstName, a.lastName) for a in r.applicants or [] if a and a.firstName is not None and a.lastName is not None}
    want = plain_components(names, 5)
    sizes = Counter(want.values())
    got = {r.company: (r.cluster, r.cluster_size) for r in company_talent_clusters(spark, folder).collect()}
    assert got == {c: (root, sizes[root]) for c, root in want.items()} and max(sizes.values()) > 1
