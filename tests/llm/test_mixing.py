"""Source mixing: plain targets, words near them, and the odds of preferred documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from starforge.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string, target string, n string"


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        open_ = [s for s in order if s not in full]
        level = (sum(sizes.values()) - sum(full.values())) / max(sum(weight[s] for s in open_), 1)
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return {**full, **{s: weight[s] * level for s in open_}}
        full.update({s: most * sizes[s] for s in over})


def check(rows, got, miss=None):
    """Without ``miss``, a source may miss its target by half of its largest document."""
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in rows}
    sizes = defaultdict(int)
    for i, _, source in rows:
        sizes[source] += size[i]
    targets, taken = plain_targets(sizes), defaultdict(int)
    assert len(got) == len(rows)
    for i, _, source in rows:
        r = got[i]
        assert (r.size, r.source_size) == (size[i], sizes[source]) and abs(r.target - targets[source]) < 1e-6 * max(targets[source], 1)
        assert 0 <= r.copies <= 3
        taken[source] += r.copies * r.size
    for source, target in targets.items():
        allowed = max(size[i] for i, _, s in rows if s == source) / 2 if miss is None else miss
        assert abs(taken[source] - target) <= allowed, (source, taken[source], target)


def test_targets_and_odd_rows(spark):
    # Made-up texts: one source holds most words, one has a single long document, one only empty texts.
    rng = random.Random(1)

    def text(n: int) -> str:
        return rng.choice(" \t\n").join(["wörd"] * n) + rng.choice(["", " ", "\n"])

    rows = [(k, text(rng.randint(0, 60)), "hot") for k in range(800)] + [(1000 + k, text(rng.randint(1, 9)), rng.choice(["a", "é", "Z", None, ""])) for k in range(300)]
    rows += [(2000, text(3000), "hot"), (2001, None, "empty"), (2002, " \n", "empty"), (2003, None, None)]
    docs = spark.createDataFrame([(*row, "s", "s", "s") for row in rows], SCHEMA)
    got = {r.id: r for r in mix_sources(docs).collect()}
    check(rows, got, miss=3)
    again = {r.id: r for r in mix_sources(docs.repartition(3)).collect()}
    assert got == again
    assert mix_sources(docs.limit(0)).isEmpty()


def test_preferred_documents(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10).alias("text"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"), (F.col("id") % 2 * 3 + 1).alias("liking")
    )
    got = mix_sources(docs, weights=(1, 3), preference_col="liking").toPandas()
    low = got[got.id < 2000]
    assert low.copies.sum() == 1000 and low.copies.max() == 1
    # Half of the documents with odds 1 : 4 on average: a third and two thirds.
    assert 0.28 < low[low.id % 2 == 0].copies.mean() < 0.39


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").collect()
    got = mixed_documents(spark, sf0001).withColumn("copies", F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0)).withColumnRenamed("doc_id", "id")
    check([tuple(r) for r in docs], {r.id: r for r in got.collect()})
