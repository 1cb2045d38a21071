"""Session helpers: the shared checkpoint folder and per-run scratch folders under it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins at run time (broadcasting only sides measured
# small, splitting skewed partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory or the ``spark.checkpoint.dir`` setting. When
    neither is set and Spark runs in local mode, a fresh temporary folder is taken; on a cluster
    the setting is required, because executors need a shared location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


_open_scopes: list[list[str]] = []


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's tables."""
    path = f"{checkpoint_dir(spark)}/starforge-{purpose}-{uuid.uuid4().hex[:12]}"
    for made in _open_scopes:
        made.append(path)
    return path


@contextmanager
def discarded_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the ``with`` block when it ends.

    For work whose results are written elsewhere and whose intermediate copies must not stay, such as
    those with personal names. DataFrames that read from those copies are unusable afterwards.
    """
    made: list[str] = []
    _open_scopes.append(made)
    try:
        yield
    finally:
        _open_scopes.remove(made)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block only.

    A streaming query started there keeps them, since it works on its own copy of the session.
    """
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended options that are safe to change at run time."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
