"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starforge.llm import ranking
from starforge.llm.ranking import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple], items: list[tuple], top: int = 10) -> dict[tuple, tuple]:
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        for rank, (score, missing, i) in enumerate(sorted(scores)[:top], 1):
            out[item, rank] = (None if missing else i, -score)
    return out


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", 300)
    monkeypatch.setattr(ranking, "PART_CHARS", 2000)
    # Made-up texts of few words, so that many scores tie; copies, empty and very long texts.
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "é", "É", "x1", "漢字", *(f"w{k}" for k in range(60))]
    weights = [40, 20, 20, 5, 5, 3, 2, *([1] * 60)]
    docs = [(k, rng.choice(" -_\n").join(rng.choices(vocabulary, weights, k=rng.choice([1, 3, 30])))) for k in range(900)]
    docs += [(2000 + k, docs[5][1]) for k in range(30)] + [(3000, None), (3001, ""), (3002, "!?"), (3003, "the w1 " * 20_000), (None, "w59 w58")]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 12])))) for k in range(40)]
    items += [("copy", docs[5][1]), ("none", None), ("blank", "..."), ("unknown", "zzz"), (None, "w59")]
    source = spark.createDataFrame([(i, text, "s", 1) for i, text in docs], "doc_id long, text string, item string, score int").repartition(3)
    found = rank_documents(source, spark.createDataFrame(items + items[:2], "item_id string, text string"))
    got = [((r["item"], r["rank"]), (r["id"], r["score"])) for r in found.collect()]
    assert len(dict(got)) == len(got)
    assert dict(got) == plain_ranks(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).isEmpty() and rank_documents(docs, items.limit(0)).isEmpty()


def test_whole_table(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    want = plain_ranks([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in benchmark_matches(spark, sf0001).collect()} == want
