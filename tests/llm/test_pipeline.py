"""The corpus pipeline on a shared data folder."""

from __future__ import annotations

import corpus_pipeline
from starforge.llm.similarity import near_duplicates
from starforge.operators.keys import materialize


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf0001))
        counts.append(docs.count())
        if name == "near deduplication":
            assert near_duplicates(docs).where("component != id").isEmpty()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]


def test_rows_without_an_id_of_their_own(spark):
    # Made-up texts, long enough to have shingles in common.
    a, b, c, d = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd")
    rows = [(1, a), (None, a), (None, b), (2, c), (2, d), (3, d), (4, "once more"), (4, "once more")]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        near = stage is corpus_pipeline.drop_near_copies
        docs = spark.createDataFrame([(i, text + " end" * (near and k % 2)) for k, (i, text) in enumerate(rows)], "doc_id long, text string")
        got = [(r.doc_id, r.text.replace(" end", "")) for r in stage(spark, docs, "").collect()]
        assert sorted(got, key=str) == sorted([(1, a), (None, b), (2, c), (2, d), (4, "once more")] + [(4, "once more")] * near, key=str)
