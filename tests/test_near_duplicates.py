"""Reposted jobs and the edit-distance join behind them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starforge.operators.spellings import near_spellings
from starforge.plans.entities import near_duplicate_postings, reposted_jobs

SCHEMA = "id string, title string, company string, city string"


def groups(rows) -> dict[str, str]:
    return {r.id: r.representative for r in rows}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_the_distance_are_found(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(300)]
    for text in texts[:60]:
        letters = list(text * 2)
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
        texts.append("".join(letters))
        texts.append(text * 2)
    texts = sorted(set(texts))
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.text, r.other): r.distance for r in near_spellings(rows, rows, 3).collect()}
    pairs = {(a, b): distance(a, b) for a in texts for b in texts if a != b and abs(len(a) - len(b)) <= 3}
    assert got == {pair: d for pair, d in pairs.items() if d <= 3 and d * 2 <= max(map(len, pair))}


def test_typos_link_and_other_names_do_not(spark):
    # Made-up postings: the levels and cities are in common use, the misspelt words are not.
    common = [(f"{level}-{city}", f"{level} data engineer", "Quillon Staffing", city) for level in ("junior", "senior", "staff") for city in ("Lisbon", "Porto", "Faro", "Paro")]
    typos = [("t1", "senior data enginer", "quillon STAFFING ", "Lisbon"), ("t2", "senior data engineer!", "Quilon Stafing", "Lisbon"), ("t3", "senior dxtx engineer", "Quillon Staffing", "Lisbxn")]
    others = [("n1", None, None, None), ("n2", "", "", None), (None, "senior data engineer", "Quillon Staffing", "Lisbon"), ("n3", "night nurse", "harbour clinic", "Porto")]
    got = groups(reposted_jobs(spark.createDataFrame(common + typos + others, SCHEMA)).collect())
    assert got == {**{i: "senior-Lisbon" for i in ("senior-Lisbon", "t1", "t2", "t3")}, "n1": "n1", "n2": "n1"}


def test_typos_within_the_largest_company(spark, data_root):
    postings = spark.read.parquet(str(data_root / "sf0.01" / "postings.parquet")).select("id", "title", "company", "city")
    company = postings.where("company IS NOT NULL").groupBy("company").count().orderBy(F.desc("count")).first().company
    texts = postings.where(F.col("company") == company).dropna().dropDuplicates(["title", "company", "city"]).orderBy("id").limit(250).collect()
    rng, copies = random.Random(7), []
    for k, row in enumerate(texts):
        letters = list("|".join([row.title, row.company, row.city]))
        for at in rng.sample([i for i, c in enumerate(letters) if c.isalpha()], 3):
            letters[at] = rng.choice("bcdfghjk")
        copies.append((f"copy-{k}", *"".join(letters).split("|")))
    got = groups(reposted_jobs(postings.unionByName(spark.createDataFrame(copies, SCHEMA))).collect())
    linked = sum(f"copy-{k}" in got and got[f"copy-{k}"] == got.get(row.id) for k, row in enumerate(texts))
    assert linked >= 0.9 * len(texts), linked


def test_whole_table(spark, sf0001):
    rows = near_duplicate_postings(spark, sf0001).collect()
    ids = {}
    for r in rows:
        ids.setdefault(r.representative, set()).add(r.id)
    assert rows and all(len(ids[r.representative]) == r.ids >= 2 and min(ids[r.representative]) == r.representative for r in rows)
