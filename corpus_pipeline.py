"""From raw documents to training tokens, in five stages over whole tables.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the
columns they were given, with fewer rows. ``run`` applies them in order and writes each result
before the next stage reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, digests, passages, similarity, toxicity
from starforge.operators.keys import materialize
from starforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    index = toxicity.learn_from_labels(spark, docs, data_dir)
    # The whole row travels as the id, so no join is needed afterwards.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(rows, index, "row").where("score < 0.5").select("id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of all with equal text: the one with the smallest id, NULL being the largest."""
    rows = _keyed(docs)
    index = digests.DigestIndex(spark, f"pipeline_digests_{uuid.uuid4().hex}")
    return _without(rows, digests.deduplicate(rows, index, "key").where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group linked by similar five-word shingles: the one with the smallest id, NULL being the largest."""
    rows = _keyed(docs)
    found = similarity.near_duplicates(rows, id_col="key")
    return _without(rows, found.where(F.col("id") != F.col("component")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return passages.find_passages(rows, read_table(spark, data_dir, "benchmark"), "row").where("n_hit = 0").select("id.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    tokens = bpe.decode(bpe.encode(docs, ranks), ranks)
    return tokens.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


def _keyed(docs: DataFrame) -> DataFrame:
    """A written copy of the documents with a ``key`` for each row, in the order of their ids.

    Ids can be NULL or stand in several rows, so they do not tell which row to drop.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return materialize(docs.withColumn("key", key))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The keyed documents whose row is not among the dropped ones, without their keys."""
    gone = dropped.select(F.col("id.row").alias("dropped_row"))
    return rows.join(gone, F.col("key.row") == F.col("dropped_row"), "left_anti").drop("key")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
