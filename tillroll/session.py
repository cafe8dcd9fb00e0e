"""Session-level helpers: where jobs keep their tables and streaming progress."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; where it is unset, a folder beside the warehouse
    tables (``spark.sql.warehouse.dir``) serves, as every executor reaches
    that too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (file-system metadata only)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def scale_settings(data_bytes: int, total_cores: int | None = None,
                   partition_bytes: int = 512 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for jobs reading ``data_bytes`` of Parquet.

    The initial shuffle partition count targets ``partition_bytes`` per
    partition after the text columns are decoded (about three times their
    Parquet size), at least two per core; adaptive execution then coalesces
    small partitions and splits skewed join partitions at run time.
    """
    partitions = max(200, -(-data_bytes * 3 // partition_bytes))
    if total_cores:
        partitions = max(partitions, 2 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
