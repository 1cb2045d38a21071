"""Exact deduplication against a plain dictionary, also over several batches."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import functions as F

from starforge.llm.digests import DigestIndex, deduplicate, exact_duplicates

SCHEMA = "doc_id long, text string, digest string"


def digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_batches_keep_the_smallest_new_id(spark):
    first = [(5, "a  b", "q"), (3, "a\tb", "q"), (9, None, None), (7, "", "q"), (1, "a b", "q"), (8, " a b", "q")]
    second = [(2, "a b", "q"), (11, "new", "q"), (10, "new", "q"), (None, "new", "q"), (None, "lone", "q")]
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=3)
    got = {r.id: r for r in deduplicate(spark.createDataFrame(first, SCHEMA), index).collect()}
    assert {i for i, r in got.items() if r.kept} == {3, 7, 1, 8}
    assert (got[5].keep_id, got[5].group_size, got[9].keep_id) == (3, 2, 7)
    assert all(bytes(got[i].digest).hex() == digest(text) for i, text, _ in first)
    later = deduplicate(spark.createDataFrame(second, SCHEMA), index).collect()
    assert len(later) == len(second)
    assert sorted((r.id is None, r.id) for r in later if r.kept) == [(False, 10), (True, None)]
    assert spark.table(index.table).count() == 6


def test_empty_batch(spark):
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=2)
    assert deduplicate(spark.createDataFrame([], SCHEMA), index).count() == 0


def test_whole_table(spark, sf0001):
    got = exact_duplicates(spark, sf0001).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").toPandas()
    docs["digest"] = docs.text.map(digest)
    groups = docs.groupby("digest").doc_id
    for doc_id, key in zip(docs.doc_id, docs.digest):
        row = got.loc[doc_id]
        assert (row.text_sha256, row.keep_id, row.group_size) == (key, groups.min()[key], groups.size()[key])
        assert row.kept == (doc_id == row.keep_id)
    assert len(got) == len(docs)
