"""Session helpers: a sensible default session and the shared working folder.

Jobs never depend on session settings for their results; these helpers only
make local runs and cluster runs convenient.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "marquee") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .getOrCreate()
    )


@contextmanager
def small_tasks(spark: SparkSession, rows: int, read: str = "16m") -> Iterator[None]:
    """What starts in the block is divided by the number of ``rows``, so that the
    memory of a task doesn't grow with the tables: a task reads at most ``read``
    of stored files, and shuffles have a partition for each million rows, or
    more if the session says so.  Afterwards the session is as before."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // 1_000_000))
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": read,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": read,
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def warehouse_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the session's warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one.  Only when neither is set, as in a local session, a new
    folder below the warehouse folder, which the cluster shares as well, is
    registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    spark.sparkContext.setCheckpointDir(warehouse_path(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the shared folder, unique per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
