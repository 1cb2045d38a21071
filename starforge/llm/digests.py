"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per digest
before any join, compared with the index by an anti join on the digest, and its unseen digests are
appended. Everything is built-in functions, so texts are hashed inside the scan and only digests
are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starforge.session import checkpoint_dir
from starforge.sources.tables import read_table

HOT_DIGESTS = 1000

ENTRY = "digest binary, keep_id bigint, group_size bigint"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_of(text: Column) -> Column:
    """The SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


class DigestIndex:
    """The digests of all texts seen so far, in a bucketed table of the session's catalog."""

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        """One row per digest and batch that added copies of it; empty before the first batch."""
        try:
            return self.spark.table(self.table)
        except AnalysisException:
            return self.spark.createDataFrame([], ENTRY)

    def add(self, digests: DataFrame) -> None:
        """Append the digests of a batch that the index does not hold yet.

        ``digests`` has a row per document: ``digest`` and ``id``. The smallest id of a new digest
        becomes its keeper; a digest whose ids are all NULL has no keeper id.
        """
        groups = digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = groups.hint("merge").join(self.read().hint("merge"), "digest", "left_anti")
        (
            new.repartition(self.buckets, "digest")
            .write.mode("append")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the texts of ``docs`` to the index; return one row per document with its keeper.

    Columns: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Texts are equal when
    they match after normalising white space. Of equal texts new to the index the smallest id
    stays; of texts that an earlier batch brought, none does. NULL texts count as empty. Rows that
    repeat an id and its text are all kept or all dropped, and a NULL id stays only where no other
    id has its text.

    The index must not be given the same batch twice; a rerun starts from the table as it was.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/digests-{uuid.uuid4().hex}"
    docs.select(F.col(id_col).alias("id"), digest_of(F.col(text_col)).alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    index.add(digests)
    return keepers(digests, index.read())


def keepers(digests: DataFrame, entries: DataFrame) -> DataFrame:
    """Each document's digest with the index entry it belongs to.

    The largest groups are joined by broadcast. There are at most ``HOT_DIGESTS`` of them, and any
    other group then holds under one in ``HOT_DIGESTS`` of the rows, so no key of the sort-merge
    join is hot. Rows already joined go into that join under a digest of their own.
    """
    hot = entries.orderBy(F.desc("group_size"), "digest").limit(HOT_DIGESTS)
    hot = hot.select("digest", F.struct("keep_id", "group_size").alias("hot"))
    spread = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.xxhash64("id").cast("string").cast("binary"))
    rows = digests.join(F.broadcast(hot), "digest", "left").withColumn("probe", spread)
    rest = entries.select(F.col("digest").alias("probe"), F.struct("keep_id", "group_size").alias("cold"))
    found = rows.join(rest, "probe", "left").withColumn("entry", F.coalesce("hot", "cold"))
    return found.select(
        "id", "entry.keep_id", "entry.group_size", F.col("id").eqNullSafe(F.col("entry.keep_id")).alias("kept"), "digest"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, from an index built over the whole table."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    found = deduplicate(read_table(spark, data_dir, "documents"), index)
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
