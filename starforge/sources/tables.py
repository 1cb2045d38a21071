"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting records of listed landing files, one row per record."""
    return read_table(spark, data_dir, "postings")
